-- uses: features_by_day
SELECT f.*,
       CASE WHEN snapshot_date + 90 > DATE '2026-06-30' THEN NULL
            WHEN churn_date <= snapshot_date + 90 THEN 1
            ELSE 0 END AS churned_90d
FROM features_by_day f
JOIN account_days USING (customer_id, snapshot_date)
WHERE is_alive
