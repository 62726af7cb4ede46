SELECT offered_on, count(*) FILTER (NOT is_holdout) AS treated,
       count(*) FILTER (is_holdout) AS held_out,
       avg(stays) FILTER (NOT is_holdout) AS treated_survival,
       avg(stays) FILTER (is_holdout) AS holdout_survival,
       treated_survival - holdout_survival AS survival_gain,
       sqrt(treated_survival * (1 - treated_survival) / treated
            + holdout_survival * (1 - holdout_survival) / held_out) AS standard_error
FROM (SELECT *, coalesce(churn_date > offered_on + 90, true)::INT AS stays
      FROM retention_offers LEFT JOIN churn_events USING (customer_id)
      WHERE churn_date IS NULL OR churn_date > offered_on)
GROUP BY offered_on
