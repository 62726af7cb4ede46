WITH runs AS (
    SELECT customer_id, scored_at, churn_score,
           CASE WHEN churn_score <= 0.05 THEN 'Low' WHEN churn_score <= 0.15 THEN 'Watch'
                WHEN churn_score <= 0.35 THEN 'High' ELSE 'Critical' END AS risk_band,
           min(churn_score) OVER (PARTITION BY customer_id ORDER BY scored_at DESC) >= 0.15
               AS at_risk_ever_since
    FROM model_scores
)
SELECT customer_id, count(*) OVER account AS runs, scored_at, churn_score, risk_band,
       lag(churn_score) OVER in_order AS previous_score,
       lag(risk_band) OVER in_order AS previous_band,
       churn_score >= 0.15 AND coalesce(previous_score, 0) < 0.15 AS newly_at_risk,
       min(scored_at) FILTER (at_risk_ever_since) OVER account AS at_risk_since
FROM runs
WINDOW account AS (PARTITION BY customer_id),
       in_order AS (PARTITION BY customer_id ORDER BY scored_at)
QUALIFY scored_at = max(scored_at) OVER account
