-- uses: offers_by_level
SELECT count(*) AS at_risk_accounts, count(*) FILTER (best > 0) AS worthwhile_accounts,
       coalesce(sum(best) FILTER (best > 0), 0) AS recoverable_value
FROM (SELECT round_even(max(benefit), 0)::BIGINT AS best
      FROM offers_by_level
      WHERE p >= 0.15 AND level IN (0, 5, 10, 15, 20, 25, 30)
      GROUP BY customer_id)
