-- uses: churn_drivers
SELECT customer_id, scored_at, feature, driver_order, label,
       max(churn_score - score) AS contribution
FROM (SELECT customer_id, scored_at, churn_score, unnest(driver_scores, recursive := true)
      FROM model_scores)
JOIN churn_drivers USING (feature)
WHERE score IS NOT NULL
GROUP BY ALL
