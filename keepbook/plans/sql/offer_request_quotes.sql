-- uses: best_offer, breakeven_by_horizon
WITH requests AS (
    SELECT DISTINCT request_id, customer_id, coalesce(discount_pct, 0.15) AS d,
           coalesce(horizon_months, 12) AS horizon,
           CASE WHEN customer_id IS NULL OR d NOT BETWEEN 0 AND 0.6 OR horizon NOT BETWEEN 1 AND 36
                     THEN 'invalid'
                WHEN p IS NULL THEN 'not_found' ELSE 'ok' END AS outcome
    FROM offer_requests LEFT JOIN offer_stakes USING (customer_id)
), priced AS (
    SELECT *, 0.78::DOUBLE * horizon * mrr::DOUBLE AS stake,
           p0 * (1 - ceiling * (1 - exp(-8 * d))) AS p1, stake * (p0 - p1) AS saved,
           stake * d * (1 - p1) + outreach AS cost, saved - cost AS benefit
    FROM requests JOIN offer_stakes USING (customer_id)
    WHERE outcome = 'ok'
), answers AS (
    SELECT request_id, round_even(cost, 0)::BIGINT AS retention_cost,
           round_even(saved, 0)::BIGINT AS expected_revenue_saved,
           round_even(benefit, 0)::BIGINT AS expected_benefit,
           CASE WHEN cost > 0 THEN round(benefit / cost, 2) ELSE 0 END AS roi,
           CASE WHEN cost > 0 AND benefit >= cost THEN 'Offer the discount'
                WHEN benefit > 0 THEN 'Offer, but the margin is thin'
                WHEN price_sensitivity < 0.35 THEN 'Do not discount - fix the root cause'
                ELSE 'Do not discount at this level' END AS recommendation,
           breakeven_discount_pct, best_discount_pct, best.expected_benefit AS best_benefit,
           primary_reason
    FROM priced
    JOIN breakeven_by_horizon USING (customer_id, horizon)
    JOIN best_offer best USING (customer_id)
)
SELECT request_id, customer_id, d AS discount_pct, horizon AS horizon_months, outcome,
       answers.* EXCLUDE (request_id)
FROM requests
LEFT JOIN answers USING (request_id)
