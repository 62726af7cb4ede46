SELECT cohort_month, months_since_signup, count(*) AS cohort_size,
       count(*) FILTER (end_date IS NULL OR end_date >= day) AS retained
FROM (SELECT end_date, date_trunc('month', start_date)::DATE AS cohort_month,
             n::INT AS months_since_signup, cohort_month + to_months(n::INT) AS day
      FROM subscriptions, range(25) AS offsets(n))
WHERE day <= DATE '2026-06-30'
GROUP BY cohort_month, months_since_signup
