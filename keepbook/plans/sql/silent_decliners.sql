SELECT customer_id, company_name, mrr, latest[4] AS logins_3m_ago, latest[1] AS logins_now,
       round(100 * (logins_now::BIGINT - logins_3m_ago) / nullif(logins_3m_ago, 0))::BIGINT
           AS pct_change
FROM (SELECT customer_id, list(logins ORDER BY month_start DESC) AS latest
      FROM (SELECT DISTINCT * FROM usage_monthly) GROUP BY customer_id)
JOIN subscriptions USING (customer_id)
JOIN customers USING (customer_id)
ANTI JOIN (SELECT * FROM support_tickets WHERE created_at >= DATE '2026-03-31') USING (customer_id)
WHERE status = 'Active' AND 2 * logins_now::BIGINT < logins_3m_ago
ORDER BY mrr DESC, customer_id
LIMIT 50
