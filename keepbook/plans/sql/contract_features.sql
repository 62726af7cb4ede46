-- uses: contract_by_day, living_accounts
SELECT * FROM contract_by_day SEMI JOIN living_accounts USING (customer_id, snapshot_date)
