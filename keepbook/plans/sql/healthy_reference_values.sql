-- uses: numeric_feature_values, churn_drivers
SELECT feature, quantile_level::DOUBLE AS quantile_level, quantile_level < 0.5 AS higher_is_worse,
       count(value) AS accounts,
       CASE quantile_level WHEN 0.75 THEN quantile_cont(value, 0.75)
                           WHEN 0.25 THEN quantile_cont(value, 0.25)
                           ELSE quantile_cont(value, 0.10) END AS healthy_value
FROM churn_drivers d
LEFT JOIN (SELECT * FROM numeric_feature_values WHERE snapshot_date = DATE '2025-09-30')
    USING (feature)
GROUP BY feature, d.quantile_level
