-- uses: breakeven_by_horizon
SELECT customer_id, breakeven_discount_pct FROM breakeven_by_horizon WHERE horizon = 12
