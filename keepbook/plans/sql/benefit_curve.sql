-- uses: offers_by_level
SELECT customer_id, level AS discount_pct, round_even(saved, 0)::BIGINT AS expected_revenue_saved,
       round_even(cost, 0)::BIGINT AS retention_cost,
       round_even(benefit, 0)::BIGINT AS expected_benefit
FROM offers_by_level
