-- The thirteen drivers with their wording and healthy quantile.
SELECT * FROM (VALUES
    (1, 'seat_utilisation', 'Seats sitting unused', 0.75),
    (2, 'feature_adoption', 'Shallow product adoption', 0.75),
    (3, 'login_trend_pct', 'Usage trending down', 0.75),
    (4, 'months_since_activity', 'Gone quiet recently', 0.10),
    (5, 'active_day_rate_3m', 'Logs in rarely', 0.75),
    (6, 't90_tickets', 'Heavy support load', 0.25),
    (7, 't90_high_sev', 'Serious unresolved issues', 0.10),
    (8, 't90_avg_csat', 'Unhappy with support', 0.75),
    (9, 't90_avg_resolution_h', 'Slow ticket resolution', 0.25),
    (10, 'late_payment_rate_180d', 'Paying late', 0.10),
    (11, 'p180_failed', 'Failed payments', 0.10),
    (12, 'discount_pct', 'Price sensitive (deep discount)', 0.25),
    (13, 'tenure_months', 'Still early in lifecycle', 0.75)
) AS drivers(driver_order, feature, label, quantile_level)
