-- Every score of an account that was still there, and whether it left within 90 days.
SELECT customer_id, scored_at, churn_score AS p, churn_reason,
       coalesce(churn_date <= scored_at + 90, false)::INT AS y
FROM model_scores
LEFT JOIN churn_events USING (customer_id)
WHERE churn_date IS NULL OR churn_date > scored_at
