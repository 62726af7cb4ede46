-- uses: priced_scores
WITH runs AS (
    SELECT scored_at AS earlier_run, lead(scored_at) OVER (ORDER BY scored_at) AS later_run
    FROM (SELECT DISTINCT scored_at FROM model_scores)
    QUALIFY later_run IS NOT NULL
)
SELECT later_run AS scored_at, earlier.risk_band AS from_band, later.risk_band AS to_band,
       count(*) AS accounts, sum(coalesce(later.arr, earlier.arr)) AS arr,
       sum(coalesce(later.revenue_at_risk, 0) - coalesce(earlier.revenue_at_risk, 0))
           AS revenue_at_risk_change
FROM (SELECT * FROM priced_scores JOIN runs ON scored_at = earlier_run) earlier
FULL JOIN (SELECT * FROM priced_scores JOIN runs ON scored_at = later_run) later
    USING (customer_id, later_run)
GROUP BY later_run, earlier.risk_band, later.risk_band
