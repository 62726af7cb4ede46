-- uses: priced_book, reason_codes
SELECT customer_id, segment, mrr, p, price_sensitivity, primary_reason,
       0.78::DOUBLE * 12 * mrr::DOUBLE AS margin, 1 - pow(1 - least(p, 0.999)::DOUBLE, 4) AS p0,
       0.2 + 0.55 * price_sensitivity::DOUBLE AS ceiling,
       CASE segment WHEN 'SMB' THEN 800 WHEN 'Mid-Market' THEN 2500 WHEN 'Enterprise' THEN 8000
            ELSE 1500 END AS outreach
FROM priced_book
JOIN reason_codes USING (customer_id)
