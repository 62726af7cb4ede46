-- uses: account_days
SELECT customer_id, snapshot_date,
       count(*) FILTER (age < 90) AS t90_tickets,
       count(*) FILTER (age < 90 AND severity IN ('High', 'Critical')) AS t90_high_sev,
       coalesce(sum(is_escalated) FILTER (age < 90), 0) AS t90_escalations,
       coalesce(avg(csat_score) FILTER (age < 90), 4) AS t90_avg_csat,
       coalesce(avg(resolution_hours) FILTER (age < 90), 0) AS t90_avg_resolution_h,
       count(*) FILTER (age < 365) AS t365_tickets,
       coalesce(avg(csat_score) FILTER (age < 365), 4) AS t365_avg_csat,
       count(*) FILTER (age < 90) / greatest(max(seats_licensed), 1) AS tickets_per_seat_90d
FROM (
    SELECT a.*, t.* EXCLUDE (customer_id), snapshot_date - created_at AS age
    FROM account_days a
    LEFT JOIN (SELECT DISTINCT * FROM support_tickets) t
           ON t.customer_id = a.customer_id AND created_at <= snapshot_date
)
GROUP BY customer_id, snapshot_date
