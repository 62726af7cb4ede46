-- uses: fact_monthly
SELECT date_key, rate AS logo_churn_rate,
       avg(rate) OVER (ORDER BY date_key ROWS 2 PRECEDING) AS avg_3m,
       coalesce(rate - earlier, rate, -earlier) AS change_vs_last_month
FROM (SELECT date_key, churned_accounts / nullif(active_accounts, 0) AS rate,
             lag(rate) OVER (ORDER BY date_key) AS earlier
      FROM fact_monthly)
