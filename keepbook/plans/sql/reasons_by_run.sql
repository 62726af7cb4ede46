-- uses: contributions_by_run
SELECT customer_id, scored_at,
       coalesce((list({'feature': feature, 'label': label,
                       'impact_pp': round_even(1000 * contribution, 0)::DOUBLE / 10}
                      ORDER BY contribution DESC, driver_order)
                 FILTER (contribution > 0.004))[1:3], []) AS reasons,
       coalesce(reasons[1].label, 'No clear signal') AS primary_reason,
       coalesce(round_even(
           coalesce(sum(10000000 * contribution::DECIMAL(18, 4)) FILTER (contribution > 0 AND
               feature IN ('discount_pct', 'late_payment_rate_180d', 'p180_failed')), 0)
           / sum(10000 * contribution) FILTER (contribution > 0), 0) / 1000,
           0.2)::DECIMAL(5, 3) AS price_sensitivity
FROM model_scores
LEFT JOIN contributions_by_run USING (customer_id, scored_at)
GROUP BY customer_id, scored_at
