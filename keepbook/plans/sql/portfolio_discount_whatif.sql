-- uses: offer_stakes
SELECT level AS discount_pct, avg(risk) AS churn_risk_12m, avg(uplift) AS avg_uplift,
       sum(margin * risk * uplift) AS expected_revenue_saved,
       sum(margin * level / 100 * (1 - risk * (1 - uplift))
           + if(segment IN ('SMB', 'Mid-Market'), outreach, 8000)) AS retention_cost,
       expected_revenue_saved - retention_cost AS expected_benefit,
       expected_benefit > 0 AS is_positive
FROM (SELECT *, 1 - pow(1 - p, 4) AS risk, ceiling * (1 - exp(-8 * level / 100)) AS uplift
      FROM (SELECT *, unnest(range(41)) AS level FROM offer_stakes))
GROUP BY level
