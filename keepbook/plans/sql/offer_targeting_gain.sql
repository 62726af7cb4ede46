-- uses: reasons_by_run
WITH ranked AS (
    SELECT is_holdout, coalesce(churn_date <= offered_on + 90, false) AS left_soon,
           count(*) OVER () AS cases,
           row_number() OVER (
               ORDER BY round_even(1 - pow(1 - churn_score::DOUBLE, 4), 4)::DECIMAL(6, 4)
                        * (0.2 + 0.55 * price_sensitivity::DECIMAL(5, 3)) DESC, offer_id) AS place
    FROM (SELECT *, offered_on AS scored_at FROM retention_offers)
    JOIN model_scores USING (customer_id, scored_at)
    JOIN reasons_by_run USING (customer_id, scored_at)
    LEFT JOIN churn_events USING (customer_id)
    WHERE churn_date IS NULL OR churn_date > offered_on
),
tops AS (
    SELECT top_pct::INT AS top_pct, count(*) FILTER (NOT is_holdout) AS treated,
           count(*) FILTER (is_holdout) AS held_out,
           count(*) FILTER (left_soon AND NOT is_holdout) AS treated_leavers,
           count(*) FILTER (left_soon AND is_holdout) AS holdout_leavers,
           holdout_leavers * treated / nullif(held_out, 0) - treated_leavers AS accounts_saved
    FROM range(1, 101) AS shares(top_pct) LEFT JOIN ranked ON place <= top_pct * cases // 100
    GROUP BY top_pct
)
SELECT *, (SELECT accounts_saved / (treated + held_out) FROM tops WHERE top_pct = 100)
          * (treated + held_out) AS saved_at_random
FROM tops
