-- uses: priced_book
SELECT risk_band, count(*) AS accounts, round(sum(b.arr))::BIGINT AS arr,
       sum(revenue_at_risk)::BIGINT AS revenue_at_risk,
       round(10000 * sum(p) / (10 * count(*))) / 10 AS avg_risk_pct,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_of_accounts,
       round(100000 * sum(b.arr) / nullif(100 * sum(sum(b.arr)) OVER (), 0)) / 10 AS pct_of_arr
FROM priced_book b
GROUP BY risk_band
