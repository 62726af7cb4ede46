-- uses: offers_by_level
SELECT customer_id, round(p0, 4) AS churn_probability_12m,
       round(p1, 4) AS churn_probability_12m_with_offer,
       round(100 * (p0 - p1), 2) AS risk_reduction_pp,
       round_even(12 * mrr, 0)::BIGINT AS annual_revenue,
       round_even(cost, 0)::BIGINT AS retention_cost,
       round_even(saved, 0)::BIGINT AS expected_revenue_saved,
       round_even(benefit, 0)::BIGINT AS expected_benefit,
       CASE WHEN cost > 0 THEN round(benefit / cost, 2) ELSE 0 END AS roi
FROM offers_by_level
WHERE level = 15
