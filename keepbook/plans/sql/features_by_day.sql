-- uses: contract_by_day, engagement_by_day, momentum_by_day, support_by_day, billing_by_day
SELECT *
FROM contract_by_day
JOIN engagement_by_day USING (customer_id, snapshot_date)
JOIN momentum_by_day USING (customer_id, snapshot_date)
JOIN support_by_day USING (customer_id, snapshot_date)
JOIN billing_by_day USING (customer_id, snapshot_date)
