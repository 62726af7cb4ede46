-- uses: dim_date, priced_book
WITH facts AS (
    SELECT unnest(['scored_customer', 'scored_tier', 'scored_date']) AS relationship,
           unnest([customer_id::TEXT, tier, date_trunc('month', scored_at)::DATE::TEXT]) AS key
    FROM priced_book
    UNION ALL SELECT 'monthly_date', date_key::TEXT FROM fact_monthly
), dimensions AS (
    SELECT relationship, key, count(*) AS holders
    FROM (SELECT 'scored_customer' AS relationship, customer_id::TEXT AS key FROM customers
          UNION ALL SELECT 'scored_tier', tier FROM price_plans
          UNION ALL SELECT unnest(['scored_date', 'monthly_date']), date_key::TEXT FROM dim_date)
    GROUP BY ALL
)
SELECT *, unmatched_rows = 0 AND repeated_keys = 0 AS is_valid
FROM (SELECT r.relationship, count(f.relationship) AS fact_rows,
             count(f.relationship) - count(holders) AS unmatched_rows,
             count(*) FILTER (holders > 1) AS ambiguous_rows,
             (SELECT count(*) FROM dimensions every
              WHERE every.relationship = r.relationship AND every.holders > 1) AS repeated_keys
      FROM unnest(['scored_customer', 'scored_tier', 'scored_date', 'monthly_date']) r(relationship)
      LEFT JOIN facts f ON f.relationship = r.relationship
      LEFT JOIN dimensions d ON d.relationship = f.relationship AND d.key = f.key
      GROUP BY r.relationship)
