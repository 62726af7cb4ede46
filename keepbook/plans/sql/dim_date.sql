-- uses: fact_monthly
SELECT date_key, year(date_key) AS year, 'Q' || quarter(date_key) AS quarter,
       month(date_key) AS month_no, strftime(date_key, '%b') AS month_name,
       strftime(date_key, '%Y-%m') AS year_month,
       strftime(date_key + INTERVAL 9 MONTH, 'FY%y') AS fin_year,
       strftime(date_key, '%Y%m')::INT AS month_sort
FROM fact_monthly
