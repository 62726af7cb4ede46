-- uses: publish_scored_table
SELECT risk_band, count(*) AS accounts,
       row_number() OVER (ORDER BY avg(churn_probability_90d) DESC) AS risk_rank,
       100 * avg(seat_utilisation) AS seat_util_pct,
       100 * avg(feature_adoption) AS feature_adoption_pct, avg(t90_tickets) AS tickets_90d,
       avg(t90_avg_csat) AS csat, 100 * avg(late_payment_rate_180d) AS late_payment_pct,
       avg(discount_pct) AS discount_pct, avg(tenure_months) AS tenure_months
FROM publish_scored_table
GROUP BY risk_band
