-- uses: priced_book
SELECT customer_id, mrr, arr, p AS churn_probability_90d, p_yearly AS churn_probability_12m,
       risk_band, p >= 0.15 AS is_at_risk, gross_margin_arr, revenue_at_risk
FROM priced_book
