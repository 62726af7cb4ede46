-- uses: account_days
SELECT customer_id, snapshot_date, segment, industry, acquisition_channel, state, mrr,
       discount_pct, billing_cycle, seats_licensed, tier, features_available,
       round((snapshot_date - signup_date) / 30.44, 1) AS tenure_months, 12 * mrr AS arr
FROM account_days
LEFT JOIN customers USING (customer_id)
LEFT JOIN price_plans USING (plan_id)
