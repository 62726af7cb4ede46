SELECT customer_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS tickets,
       count(*) FILTER (severity IN ('High', 'Critical')) AS high_sev,
       sum(is_escalated) AS escalations, avg(csat_score) AS avg_csat,
       avg(resolution_hours) AS avg_resolution_h
FROM (SELECT DISTINCT * FROM support_tickets)
GROUP BY ALL
