-- uses: cohort_triangle
SELECT *, round(1000 * retained / cohort_size) / 10 AS retention_pct
FROM cohort_triangle
WHERE months_since_signup <= 23
