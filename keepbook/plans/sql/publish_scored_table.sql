-- uses: score_economics, reason_codes, features_by_day
SELECT customer_id, segment, industry, state, tier, billing_cycle, f.mrr, f.arr, discount_pct,
       tenure_months, seats_licensed, seat_utilisation, feature_adoption, login_trend_pct,
       t90_tickets, t90_avg_csat, late_payment_rate_180d, months_since_activity,
       churn_probability_90d, churn_probability_12m, risk_band, gross_margin_arr, revenue_at_risk,
       price_sensitivity, reasons, primary_reason, snapshot_date AS scored_at
FROM score_economics
JOIN reason_codes USING (customer_id)
JOIN features_by_day f USING (customer_id)
WHERE snapshot_date = DATE '2026-06-30'
