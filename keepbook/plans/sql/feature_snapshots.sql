-- uses: month_end_snapshots, living_accounts
SELECT * FROM month_end_snapshots SEMI JOIN living_accounts USING (customer_id, snapshot_date)
