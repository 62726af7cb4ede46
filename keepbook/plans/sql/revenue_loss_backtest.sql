-- uses: priced_scores, scored_cases
SELECT scored_at, risk_band, count(*) AS accounts, sum(y) AS leavers, sum(s.arr) AS arr,
       round(sum(s.arr::DECIMAL(24, 2) * s.p), 2) AS expected_loss, sum(s.arr * y) AS actual_loss,
       actual_loss / nullif(expected_loss, 0) AS actual_to_expected
FROM priced_scores s
JOIN scored_cases USING (customer_id, scored_at)
WHERE scored_at <= DATE '2026-04-01'
GROUP BY scored_at, risk_band
