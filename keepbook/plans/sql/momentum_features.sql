-- uses: momentum_by_day, living_accounts
SELECT * FROM momentum_by_day SEMI JOIN living_accounts USING (customer_id, snapshot_date)
