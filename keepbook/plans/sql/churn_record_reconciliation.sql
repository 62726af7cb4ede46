SELECT customer_id,
       CASE WHEN subscription_id IS NULL THEN 'event_without_subscription'
            WHEN end_date < start_date THEN 'end_before_start'
            WHEN end_date IS NOT NULL AND churn_date IS NULL THEN 'end_without_event'
            WHEN end_date IS NULL AND churn_date IS NOT NULL THEN 'event_without_end'
            WHEN end_date <> churn_date THEN 'dates_differ'
            WHEN status <> if(end_date IS NULL, 'Active', 'Churned') THEN 'status_mismatch'
       END AS finding,
       status, end_date, churn_date, churn_date - end_date AS gap_days
FROM subscriptions
FULL JOIN churn_events USING (customer_id)
WHERE finding IS NOT NULL
