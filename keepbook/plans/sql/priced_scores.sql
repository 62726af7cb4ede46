-- Every score that has a subscription, with its band and its money.
SELECT s.*, m.scored_at, m.churn_score AS p, 12 * mrr AS arr,
       round(1 - pow(1 - p, 4), 4)::DECIMAL(6, 4) AS p_yearly,
       CASE WHEN p <= 0.05 THEN 'Low' WHEN p <= 0.15 THEN 'Watch' WHEN p <= 0.35 THEN 'High'
            ELSE 'Critical' END AS risk_band,
       round_even(arr::DECIMAL(24, 2) * 0.78, 0)::DECIMAL(14, 2) AS gross_margin_arr,
       round_even(arr::DECIMAL(24, 2) * p_yearly, 0)::DECIMAL(14, 2) AS revenue_at_risk
FROM model_scores m
JOIN subscriptions s USING (customer_id)
