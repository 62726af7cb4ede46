-- uses: publish_scored_table
SELECT segment, tier, count(*) AS accounts,
       round(10000 * sum(churn_probability_90d) / (10 * count(*))) / 10 AS predicted_churn_pct,
       round(sum(arr))::BIGINT AS arr, sum(revenue_at_risk)::BIGINT AS revenue_at_risk,
       100 * avg(seat_utilisation) AS avg_seat_util_pct, avg(t90_tickets) AS avg_tickets_90d
FROM publish_scored_table
GROUP BY segment, tier
