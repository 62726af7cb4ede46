-- uses: activity_by_month
SELECT month AS date_key, active_accounts, round_even(active, 0)::BIGINT AS active_mrr,
       churned_accounts, round_even(churned, 0)::BIGINT AS churned_mrr,
       round_even(10000 * churned_accounts / greatest(active_accounts, 1), 0) / 100
           AS logo_churn_pct,
       round_even(10000 * churned_mrr / greatest(active_mrr, 1), 0) / 100 AS revenue_churn_pct
FROM activity_by_month
WHERE month <= DATE '2026-06-30'
