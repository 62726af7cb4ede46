-- uses: cohort_triangle
SELECT months_since_signup, count(*) AS cohorts, sum(cohort_size) AS accounts,
       sum(t.retained) AS retained, sum(t.retained) / sum(cohort_size) AS retention_rate,
       (SELECT sum(y.retained) / sum(y.cohort_size) FROM cohort_triangle y
        WHERE y.months_since_signup = 12) AS month_12_retention
FROM cohort_triangle t
GROUP BY months_since_signup
