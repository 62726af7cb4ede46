-- uses: account_days
SELECT customer_id, snapshot_date FROM account_days WHERE is_alive AND is_standard
