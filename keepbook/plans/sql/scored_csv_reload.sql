-- uses: publish_scored_table
SELECT customer_id, printf('Account-%06d', customer_id) AS company_name, segment, mrr,
       seat_utilisation, churn_probability_90d, revenue_at_risk, reasons, primary_reason, scored_at
FROM publish_scored_table
