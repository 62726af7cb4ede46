-- uses: account_days
SELECT customer_id, snapshot_date, plan_id, greatest(seats_licensed, 1) AS seats,
       coalesce(sum(logins) FILTER (age < 92), 0) AS u3m_logins,
       coalesce(sum(active_days) FILTER (age < 92), 0) AS u3m_active_days,
       coalesce(avg(seats_active) FILTER (age < 92), 0) AS u3m_seats_active,
       coalesce(sum(api_calls) FILTER (age < 92), 0) AS u3m_api_calls,
       coalesce(sum(logins) FILTER (age < 31), 0) AS u1m_logins,
       coalesce(sum(active_days) FILTER (age < 31), 0) AS u1m_active_days,
       coalesce(avg(seats_active) FILTER (age < 31), 0) AS u1m_seats_active,
       coalesce(avg(features_used) FILTER (age < 92), 0) AS mean_features_used,
       coalesce(sum(logins) FILTER (age >= 92 AND age < 184), 0) AS earlier_logins,
       coalesce(avg(seats_active) FILTER (age >= 92 AND age < 184), 0) AS earlier_seats,
       min(age) FILTER (logins > 0) AS idle_days
FROM (
    SELECT a.*, u.* EXCLUDE (customer_id), snapshot_date - month_start AS age
    FROM account_days a
    LEFT JOIN (SELECT DISTINCT * FROM usage_monthly) u
           ON u.customer_id = a.customer_id AND month_start <= snapshot_date
)
GROUP BY ALL
