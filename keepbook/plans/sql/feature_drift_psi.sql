-- uses: numeric_feature_values
WITH numbers AS (
    SELECT snapshot_date, feature, round(value, 9) AS value FROM numeric_feature_values
), cuts AS (
    SELECT feature, list(DISTINCT value) AS points
    FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
                 count(*) OVER (PARTITION BY feature) AS n
          FROM numbers WHERE snapshot_date = DATE '2025-09-30' AND value IS NOT NULL)
    JOIN range(1, 10) AS deciles(k) ON place = (k * n + 9) // 10
    GROUP BY feature
), binned AS (
    SELECT snapshot_date, feature,
           CASE WHEN value IS NOT NULL
                THEN len([point FOR point IN coalesce(points, []) IF point < value])::TEXT END AS bin
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT snapshot_date, feature, bin
    FROM feature_snapshots UNPIVOT INCLUDE NULLS
         (bin FOR feature IN (segment, industry, acquisition_channel, state, billing_cycle, tier))
), counts AS (
    SELECT feature, count(*) FILTER (snapshot_date = DATE '2025-09-30') AS earlier,
           count(*) FILTER (snapshot_date = DATE '2026-06-30') AS later
    FROM binned WHERE snapshot_date <> DATE '2025-12-31' GROUP BY feature, bin
), shares AS (
    SELECT feature, least(sum(earlier) OVER whole, sum(later) OVER whole) > 0 AS comparable,
           greatest(earlier / nullif(sum(earlier) OVER whole, 0), 0.0001) AS b,
           greatest(later / nullif(sum(later) OVER whole, 0), 0.0001) AS c
    FROM counts WINDOW whole AS (PARTITION BY feature)
), names AS (
    SELECT unnest([*COLUMNS(*)]) AS feature
    FROM (SELECT alias(COLUMNS(* EXCLUDE (customer_id, snapshot_date, churned_90d)))
          FROM (SELECT count(COLUMNS(*)) FROM feature_snapshots))
)
SELECT feature, count(b) AS bins, sum((c - b) * ln(c / b)) FILTER (comparable) AS psi,
       psi > 0.2 AS drifted
FROM names
LEFT JOIN shares USING (feature)
GROUP BY feature
