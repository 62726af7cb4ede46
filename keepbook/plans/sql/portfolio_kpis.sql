-- uses: priced_book
SELECT count(*) AS active_customers, count(*) FILTER (p >= 0.15) AS at_risk_customers,
       round(1000 * at_risk_customers / nullif(count(*), 0)) / 10 AS at_risk_pct,
       round(10000 * sum(p) / count(*)) / 100 AS predicted_churn_pct,
       round(sum(arr))::BIGINT AS active_arr, sum(revenue_at_risk)::BIGINT AS revenue_at_risk,
       round(sum(arr) FILTER (p >= 0.15))::BIGINT AS arr_in_at_risk_accounts,
       round(100 * sum(mrr) / (100 * count(*)))::BIGINT AS avg_mrr, max(scored_at) AS scored_at
FROM priced_book
