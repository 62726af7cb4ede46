WITH in_use AS (
    SELECT date_trunc('month', start_date)::DATE AS cohort_month,
           date_diff('month', start_date, month_start) AS months_on, mrr
    FROM subscriptions
    JOIN (SELECT DISTINCT customer_id, month_start FROM usage_monthly) USING (customer_id)
    WHERE end_date IS NULL OR end_date >= month_start
)
SELECT cohort_month, round(at_first)::BIGINT AS starting_mrr,
       round(later)::BIGINT AS mrr_12m_later,
       round(100000 * later / nullif(100 * at_first, 0)) / 10 AS nrr_pct
FROM (SELECT cohort_month, sum(mrr) FILTER (months_on = 0) AS at_first,
             sum(mrr) FILTER (months_on = 12) AS later
      FROM in_use GROUP BY cohort_month)
WHERE at_first IS NOT NULL AND later IS NOT NULL
