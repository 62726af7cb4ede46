-- uses: benefit_curve
SELECT customer_id, discount_pct AS best_discount_pct, expected_revenue_saved, retention_cost,
       expected_benefit, expected_benefit > 0 AS is_worthwhile
FROM benefit_curve
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY expected_benefit DESC, discount_pct) = 1
