-- uses: publish_scored_table
SELECT customer_id, company_name, s.segment, tier, s.state, mrr, arr, churn_probability_90d,
       risk_band, revenue_at_risk, primary_reason, reasons, discount_pct,
       100 * seat_utilisation AS seat_util_pct, t90_tickets, tenure_months,
       row_number() OVER (ORDER BY revenue_at_risk DESC, customer_id) AS priority_rank
FROM publish_scored_table s
JOIN customers USING (customer_id)
WHERE churn_probability_90d >= 0.15
