-- uses: publish_scored_table
SELECT * EXCLUDE (reasons, bucket),
       reasons[1].label AS reason_1, reasons[1].impact_pp AS reason_1_impact_pp,
       reasons[2].label AS reason_2, reasons[2].impact_pp AS reason_2_impact_pp,
       reasons[3].label AS reason_3, reasons[3].impact_pp AS reason_3_impact_pp,
       date_trunc('month', scored_at)::DATE AS date_key,
       (5 * bucket) || '-' || (5 * bucket + 5) || '%' AS risk_bucket, bucket AS risk_bucket_sort
FROM (SELECT *, greatest(ceil(20 * churn_probability_90d) - 1, 0)::INT AS bucket
      FROM publish_scored_table)
