-- uses: portfolio_kpis, risk_bands, churn_reasons, segment_risk, monthly_churn, cohort_retention, action_list
SELECT 'v_portfolio_kpis' AS view_name, count(*) AS row_count,
       sum(active_customers)::BIGINT AS control_total
FROM portfolio_kpis
UNION ALL SELECT 'v_risk_bands', count(*), coalesce(sum(accounts), 0) FROM risk_bands
UNION ALL SELECT 'v_churn_reasons', count(*), coalesce(sum(accounts), 0) FROM churn_reasons
UNION ALL SELECT 'v_segment_risk', count(*), coalesce(sum(accounts), 0) FROM segment_risk
UNION ALL SELECT 'v_monthly_churn', count(*), coalesce(sum(churned_accounts), 0) FROM monthly_churn
UNION ALL SELECT 'v_cohort_retention', count(*), coalesce(sum(retained), 0) FROM cohort_retention
UNION ALL SELECT 'v_action_list', count(*), coalesce(sum(revenue_at_risk::BIGINT), 0) FROM action_list
