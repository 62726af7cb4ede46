-- uses: priced_scores
SELECT scored_at, risk_band, band_order, count(p) AS accounts, coalesce(sum(s.arr), 0) AS arr,
       coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk,
       coalesce(round_even(10000 * sum(p) / (10 * count(p)), 0) / 10, 0) AS avg_risk_pct,
       round_even(100000 * coalesce(sum(s.arr), 0)
                  / (100 * greatest(sum(sum(s.arr)) OVER (PARTITION BY scored_at), 1)), 0) / 10
           AS pct_of_arr
FROM (SELECT *
      FROM (SELECT DISTINCT scored_at FROM priced_scores),
           (VALUES ('Low', 1), ('Watch', 2), ('High', 3), ('Critical', 4)) b(risk_band, band_order))
LEFT JOIN priced_scores s USING (scored_at, risk_band)
GROUP BY scored_at, risk_band, band_order
