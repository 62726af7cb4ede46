-- uses: priced_book, reason_codes
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY option_value) AS sort_order
FROM (SELECT 'segment' AS kind, segment AS option_value FROM priced_book WHERE segment IS NOT NULL
      UNION
      SELECT 'reason', primary_reason FROM priced_book JOIN reason_codes USING (customer_id))
UNION ALL
VALUES ('band', 'Critical', 1), ('band', 'High', 2), ('band', 'Watch', 3), ('band', 'Low', 4)
