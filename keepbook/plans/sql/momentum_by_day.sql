-- uses: usage_windows
SELECT customer_id, snapshot_date,
       CASE WHEN earlier_logins > 0
            THEN least(greatest((u3m_logins - earlier_logins) / earlier_logins, -1), 3)
            ELSE 0 END AS login_trend_pct,
       CASE WHEN earlier_seats > 0
            THEN least(greatest((u3m_seats_active - earlier_seats) / earlier_seats, -1), 3)
            ELSE 0 END AS seat_trend_pct,
       round(least(idle_days / 30.44, 99), 1) AS months_since_activity
FROM usage_windows
