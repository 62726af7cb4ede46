-- uses: portfolio_kpis, recoverable_value
SELECT *, 0.15 AS risk_threshold,
       (SELECT r.recoverable_value FROM recoverable_value r) AS recoverable_value
FROM portfolio_kpis
