SELECT discount_quintile, round(min(discount_pct), 1)::DOUBLE AS min_discount,
       round(max(discount_pct), 1)::DOUBLE AS max_discount, count(*) AS accounts,
       round(1000 * count(lost) / count(*)) / 10 AS logo_churn_pct,
       round(100000 * sum(lost) / nullif(100 * sum(mrr), 0)) / 10 AS revenue_churn_pct,
       round(sum(lost))::BIGINT AS mrr_lost
FROM (SELECT *, CASE status WHEN 'Churned' THEN mrr END AS lost,
             ntile(5) OVER (ORDER BY discount_pct, customer_id) AS discount_quintile
      FROM subscriptions)
GROUP BY discount_quintile
