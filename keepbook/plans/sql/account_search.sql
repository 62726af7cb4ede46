-- uses: priced_book
SELECT customer_id, company_name, p AS churn_probability_90d, revenue_at_risk
FROM priced_book
WHERE p >= 0.15 AND regexp_matches(company_name, 'café|labs[^\r\n]*ltd', 'i')
