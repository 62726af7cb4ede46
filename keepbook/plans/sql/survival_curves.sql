WITH spells AS (
    SELECT segment, coalesce(end_date <= DATE '2026-06-30', false) AS has_exited,
           least(end_date, DATE '2026-06-30') - start_date AS days
    FROM subscriptions LEFT JOIN customers USING (customer_id)
    WHERE start_date <= DATE '2026-06-30' AND coalesce(end_date >= start_date, true)
), steps AS (
    SELECT segment, days AS tenure_days,
           (SELECT count(*) FROM spells other
            WHERE other.segment IS NOT DISTINCT FROM step.segment AND other.days >= step.days)
               AS at_risk,
           exits
    FROM (SELECT segment, days, count(*) AS exits FROM spells WHERE has_exited GROUP BY ALL) step
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY segment ORDER BY tenure_days) AS survival
FROM steps
