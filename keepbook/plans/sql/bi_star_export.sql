-- uses: dim_date, priced_book, fact_cohort
SELECT 'dim_date' AS table_name, count(*) AS row_count, 8 AS column_count FROM dim_date
UNION ALL SELECT 'dim_customer', count(*), 12 FROM customers
UNION ALL SELECT 'dim_plan', count(*), 5 FROM price_plans
UNION ALL SELECT 'fact_scored', count(*), 35 FROM priced_book
UNION ALL SELECT 'fact_monthly', count(*), 7 FROM fact_monthly
UNION ALL SELECT 'fact_cohort', count(*), 5 FROM fact_cohort
