-- uses: scored_cases, reasons_by_run
SELECT churn_reason, primary_reason, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY churn_reason) AS share_of_exit_reason
FROM scored_cases
JOIN reasons_by_run USING (customer_id, scored_at)
WHERE scored_at = DATE '2025-12-31' AND y = 1
GROUP BY churn_reason, primary_reason
