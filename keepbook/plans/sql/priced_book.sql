-- uses: priced_scores
SELECT b.*, company_name, segment, state, tier
FROM priced_scores b
LEFT JOIN customers USING (customer_id)
LEFT JOIN price_plans USING (plan_id)
WHERE scored_at = DATE '2026-06-30'
