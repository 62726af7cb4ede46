-- uses: cohort_triangle
SELECT *, round_even(1000 * retained / cohort_size, 0) / 10 AS retention_pct FROM cohort_triangle
