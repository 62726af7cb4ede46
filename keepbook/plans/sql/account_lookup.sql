-- uses: priced_book, reason_codes
SELECT customer_id, requests, p IS NOT NULL AS is_found, mrr, p AS churn_probability_90d,
       risk_band, revenue_at_risk, reasons
FROM (SELECT customer_id, count(DISTINCT request_id) AS requests
      FROM offer_requests WHERE customer_id IS NOT NULL GROUP BY customer_id)
LEFT JOIN (SELECT * FROM priced_book JOIN reason_codes USING (customer_id)) USING (customer_id)
