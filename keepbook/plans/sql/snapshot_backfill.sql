-- uses: month_end_snapshots
SELECT snapshot_date, count(*) AS accounts, sum(churned_90d) AS leavers,
       avg(churned_90d) AS base_rate, avg(seat_utilisation) AS avg_seat_utilisation,
       avg(login_trend_pct) AS avg_login_trend_pct, sum(t90_tickets) AS t90_tickets,
       sum(p180_failed) AS p180_failed
FROM month_end_snapshots
GROUP BY snapshot_date
