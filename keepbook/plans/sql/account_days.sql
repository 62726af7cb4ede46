-- Every subscription on every month end, and whether it was alive then.
SELECT s.*, d.snapshot_date, e.churn_date,
       s.start_date <= d.snapshot_date
           AND (e.churn_date IS NULL OR e.churn_date > d.snapshot_date) AS is_alive,
       d.snapshot_date IN (DATE '2025-09-30', DATE '2025-12-31', DATE '2026-06-30') AS is_standard
FROM subscriptions s
LEFT JOIN churn_events e USING (customer_id),
     (SELECT last_day(DATE '2025-07-01' + to_months(n::INT)) AS snapshot_date
      FROM range(12) AS months(n)) d
