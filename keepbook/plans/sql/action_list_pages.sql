-- uses: priced_book, reason_codes
WITH at_risk AS (
    SELECT * FROM priced_book JOIN reason_codes USING (customer_id) WHERE p >= 0.15
), matches AS (
    SELECT 'first' AS page_name, revenue_at_risk AS sort_value, 0 AS skipped, 50 AS size, *
    FROM at_risk
    UNION ALL
    SELECT 'smb_high', mrr, 50, 500, * FROM at_risk WHERE segment = 'SMB' AND risk_band = 'High'
    UNION ALL
    SELECT 'paying_late', revenue_at_risk, 0, 25, * FROM at_risk WHERE primary_reason = 'Paying late'
)
SELECT page_name,
       row_number() OVER (PARTITION BY page_name ORDER BY sort_value DESC, customer_id)
           AS list_position,
       count(*) OVER (PARTITION BY page_name) AS total_matches,
       customer_id, segment, risk_band, primary_reason, mrr, revenue_at_risk
FROM matches
QUALIFY list_position BETWEEN skipped + 1 AND skipped + size
