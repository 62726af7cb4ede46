WITH tickets AS (
    SELECT DISTINCT * FROM support_tickets
), accounts AS (
    SELECT status,
           (SELECT count(*) FROM tickets t
            WHERE t.customer_id = s.customer_id
              AND coalesce(s.end_date, DATE '2026-06-30') - created_at BETWEEN 0 AND 90) AS recent,
           (SELECT avg(csat_score) FROM tickets t WHERE t.customer_id = s.customer_id) AS csat
    FROM subscriptions s
)
SELECT ticket_bucket, bucket_order, count(*) AS accounts, avg(csat) AS avg_csat,
       round(1000 * count(*) FILTER (status = 'Churned') / count(*)) / 10 AS churn_rate_pct
FROM accounts
JOIN (VALUES ('0 tickets', 1, 0, 0), ('1-2', 2, 1, 2), ('3-5', 3, 3, 5), ('6+', 4, 6, NULL))
     AS buckets(ticket_bucket, bucket_order, fewest, most)
  ON recent BETWEEN fewest AND coalesce(most, recent)
GROUP BY ticket_bucket, bucket_order
