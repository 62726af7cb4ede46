-- uses: scored_cases
SELECT threshold_pct, count(*) FILTER (100 * p >= threshold_pct) AS flagged,
       count(*) FILTER (100 * p >= threshold_pct AND y = 1) AS leavers_caught,
       flagged / nullif(count(p), 0) AS flagged_share,
       leavers_caught / nullif(flagged, 0) AS hit_rate,
       leavers_caught / nullif(sum(y), 0) AS coverage
FROM range(1, 100) AS thresholds(threshold_pct)
LEFT JOIN scored_cases ON scored_at = DATE '2025-12-31'
GROUP BY threshold_pct
