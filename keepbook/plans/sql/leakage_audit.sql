-- uses: living_accounts
WITH dated AS (
    SELECT 'usage_monthly' AS source_table, customer_id, month_start AS day, loaded_on
    FROM (SELECT DISTINCT * FROM usage_monthly)
    UNION ALL
    SELECT 'support_tickets', customer_id, created_at, loaded_on
    FROM (SELECT DISTINCT * FROM support_tickets)
    UNION ALL
    SELECT 'invoices', customer_id, invoice_date, loaded_on FROM (SELECT DISTINCT * FROM invoices)
), considered AS (
    SELECT *, day <= snapshot_date AND (lookback IS NULL OR day > snapshot_date - lookback) AS used
    FROM (SELECT *
          FROM (VALUES (DATE '2025-09-30'), (DATE '2025-12-31'), (DATE '2026-06-30')) d(snapshot_date),
               (VALUES ('usage_monthly', NULL), ('support_tickets', 365), ('invoices', 180))
                   t(source_table, lookback))
    LEFT JOIN (SELECT * FROM living_accounts JOIN dated USING (customer_id))
        USING (snapshot_date, source_table)
)
SELECT snapshot_date, source_table, count(*) FILTER (used) AS rows_used,
       max(day) FILTER (used) AS max_date_used,
       count(*) FILTER (day > snapshot_date) AS rows_after,
       count(*) FILTER (used AND loaded_on > snapshot_date) AS rows_loaded_late,
       count(DISTINCT customer_id) FILTER (used AND loaded_on > snapshot_date)
           AS accounts_loaded_late
FROM considered
GROUP BY snapshot_date, source_table
