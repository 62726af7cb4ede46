-- uses: scored_cases
SELECT decile, count(*) AS accounts, avg(p) AS avg_score, avg(y) AS actual_churn,
       coalesce(avg(y) / nullif(max(base_rate), 0), 0) AS lift,
       coalesce(sum(y) / nullif(max(leavers), 0), 0) AS share_of_all_churn,
       coalesce(sum(sum(y)) OVER (ORDER BY decile) / nullif(max(leavers), 0), 0)
           AS cumulative_share
FROM (SELECT *, avg(y) OVER () AS base_rate, sum(y) OVER () AS leavers,
             ceil(10 * row_number() OVER (ORDER BY p DESC, customer_id) / count(*) OVER ())::INT
                 AS decile
      FROM scored_cases WHERE scored_at = DATE '2025-12-31')
GROUP BY decile
