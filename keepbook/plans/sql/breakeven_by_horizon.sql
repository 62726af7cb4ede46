-- uses: offer_stakes
WITH RECURSIVE search AS (
    SELECT customer_id, horizon, 0.78::DOUBLE * horizon * mrr::DOUBLE AS margin, p0, ceiling,
           outreach, 0 AS step, NULL::DOUBLE AS low, 0.6::DOUBLE AS high, 0.005::DOUBLE AS trial
    FROM offer_stakes
    JOIN (SELECT customer_id, 12 AS horizon FROM offer_stakes
          UNION SELECT customer_id, coalesce(horizon_months, 12) FROM offer_requests)
        USING (customer_id)
    UNION ALL
    SELECT customer_id, horizon, margin, p0, ceiling, outreach, step + 1,
           if(pays, trial, low), if(pays, high, trial), (trial + if(pays, high, low)) / 2
    FROM (SELECT *, p0 * ceiling * (1 - exp(-8 * trial)) AS removed,
                 margin * (removed - trial * (1 - p0 + removed)) >= outreach AS pays
          FROM search WHERE step <= 30)
)
SELECT customer_id, horizon, round(100 * low, 1) AS breakeven_discount_pct
FROM search
WHERE step = 31
