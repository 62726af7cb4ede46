-- uses: dim_date
SELECT period_kind, period_name, count(*) AS months, sum(active_accounts) AS account_months,
       sum(m.churned_accounts) AS churned_accounts,
       sum(m.churned_accounts) / nullif(sum(active_accounts), 0) AS logo_churn_rate,
       sum(churned_mrr) / nullif(sum(active_mrr), 0) AS revenue_churn_rate
FROM fact_monthly m
JOIN (SELECT date_key, unnest(['quarter', 'year', 'fin_year', 'all']) AS period_kind,
             unnest([year || '-' || quarter, year::TEXT, fin_year, 'all']) AS period_name
      FROM dim_date) USING (date_key)
GROUP BY period_kind, period_name
