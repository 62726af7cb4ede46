-- uses: priced_book, reason_codes
SELECT primary_reason, count(*) AS accounts, sum(b.revenue_at_risk)::BIGINT AS revenue_at_risk,
       round(10000 * sum(p) / (10 * count(*))) / 10 AS avg_risk_pct,
       round(100 * sum(mrr) / (100 * count(*)))::BIGINT AS avg_mrr,
       row_number() OVER (ORDER BY sum(b.revenue_at_risk) DESC, primary_reason) AS reason_rank
FROM priced_book b
JOIN reason_codes USING (customer_id)
WHERE p >= 0.15
GROUP BY primary_reason
