-- uses: priced_book
SELECT grouping(segment, tier, state) AS grouping_level, segment, tier, state,
       count(*) AS active_customers, count(*) FILTER (p >= 0.15) AS at_risk_customers,
       at_risk_customers / count(*) AS at_risk_share, sum(b.arr) AS arr, sum(b.mrr) AS mrr,
       avg(b.mrr) AS avg_mrr, sum(b.revenue_at_risk) AS revenue_at_risk,
       sum(b.arr) FILTER (p >= 0.15) AS arr_in_at_risk_accounts,
       sum(b.revenue_at_risk) / nullif(sum(b.arr), 0) AS risk_share_of_arr,
       avg(p) AS predicted_churn,
       sum(b.revenue_at_risk) FILTER (p > 0.15) / nullif(sum(b.revenue_at_risk), 0)
           AS risk_concentration
FROM priced_book b
GROUP BY CUBE (segment, tier, state)
HAVING count(*) > 0
