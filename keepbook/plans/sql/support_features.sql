-- uses: support_by_day, living_accounts
SELECT * FROM support_by_day SEMI JOIN living_accounts USING (customer_id, snapshot_date)
