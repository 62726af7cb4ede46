-- uses: offer_request_quotes
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, outcome,
       count(*) AS requests, count(*) FILTER (expected_benefit > 0) AS worthwhile,
       coalesce(sum(expected_benefit) FILTER (expected_benefit > 0), 0) AS worthwhile_benefit
FROM offer_request_quotes
JOIN (SELECT DISTINCT request_id, requested_at FROM offer_requests) USING (request_id)
GROUP BY ALL
