-- Every month from the first start onwards, held against every subscription.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)),
                                  greatest(max(end_date), DATE '2026-06-30'),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM subscriptions
), pairs AS (
    SELECT month, mrr, date_trunc('month', end_date) = month AS churns,
           start_date <= last_day(month) AND coalesce(end_date >= month, true) AS is_active
    FROM months, subscriptions
)
SELECT month, count(*) FILTER (is_active) AS active_accounts,
       coalesce(sum(mrr) FILTER (is_active), 0) AS active,
       count(*) FILTER (churns) AS churned_accounts,
       coalesce(sum(mrr) FILTER (churns), 0) AS churned
FROM pairs
GROUP BY month
