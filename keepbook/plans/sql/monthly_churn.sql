-- uses: activity_by_month
SELECT month AS month_start, active_accounts, round(active)::BIGINT AS active_mrr,
       churned_accounts, round(churned)::BIGINT AS churned_mrr,
       round(10000 * churned_accounts / active_accounts) / 100 AS logo_churn_pct,
       round(1000000 * churned / nullif(100 * active, 0)) / 100 AS revenue_churn_pct
FROM activity_by_month
WHERE active_accounts > 0
  AND month <= (SELECT max(coalesce(end_date, DATE '2026-06-30')) FROM subscriptions)
