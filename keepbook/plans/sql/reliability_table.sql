-- uses: scored_cases
WITH cases AS (
    SELECT * FROM scored_cases WHERE scored_at = DATE '2025-12-31'
), edges AS (
    SELECT DISTINCT p + (coalesce(next_p, p) - p) * (k * last_place % 10) * 0.1 AS edge
    FROM (SELECT p, lead(p) OVER ascending AS next_p, row_number() OVER ascending - 1 AS place,
                 count(*) OVER () - 1 AS last_place
          FROM cases WINDOW ascending AS (ORDER BY p, customer_id))
    JOIN range(11) AS levels(k) ON place = k * last_place // 10
)
SELECT row_number() OVER (ORDER BY bin) AS bin_no, count(*) AS accounts, min(p) AS min_score,
       max(p) AS max_score, avg(p) AS predicted, avg(y) AS actual
FROM (SELECT *, greatest((SELECT count(*) FROM edges WHERE edge < p), 1) AS bin FROM cases)
GROUP BY bin
