-- uses: scored_cases
SELECT scored_at, count(*) AS accounts, sum(y) AS leavers, avg(y) AS base_rate,
       (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
       avg(hit_rate) FILTER (y = 1) AS pr_auc, avg(pow(p - y, 2)) AS brier
FROM (SELECT *,
             rank() OVER (PARTITION BY scored_at ORDER BY p)
                 + (count(*) OVER (PARTITION BY scored_at, p) - 1) / 2 AS mean_rank,
             avg(y) OVER (PARTITION BY scored_at ORDER BY p DESC) AS hit_rate
      FROM scored_cases WHERE scored_at <= DATE '2026-04-01')
GROUP BY scored_at
