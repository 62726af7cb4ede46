-- uses: usage_windows
SELECT customer_id, snapshot_date, u3m_logins, u3m_active_days, u3m_seats_active, u3m_api_calls,
       u1m_logins, u1m_active_days, u1m_seats_active,
       least(greatest(u3m_seats_active / seats, 0), 1) AS seat_utilisation,
       CASE WHEN features_available IS NOT NULL
            THEN least(greatest(mean_features_used / greatest(features_available, 1), 0), 1)
       END AS feature_adoption,
       u3m_logins / seats AS logins_per_seat_3m,
       least(greatest(u3m_active_days / 66, 0), 1) AS active_day_rate_3m
FROM usage_windows
LEFT JOIN price_plans USING (plan_id)
