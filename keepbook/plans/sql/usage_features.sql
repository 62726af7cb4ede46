-- uses: engagement_by_day, living_accounts
SELECT * FROM engagement_by_day SEMI JOIN living_accounts USING (customer_id, snapshot_date)
