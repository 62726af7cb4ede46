-- uses: priced_book
SELECT row_number() OVER largest_first AS risk_rank, customer_id, company_name,
       b.revenue_at_risk::BIGINT AS revenue_at_risk,
       (sum(b.revenue_at_risk) OVER largest_first)::BIGINT AS cumulative_at_risk,
       round(1000 * cumulative_at_risk / nullif(sum(b.revenue_at_risk) OVER (), 0)) / 10
           AS cumulative_pct_of_risk
FROM priced_book b
WHERE company_name IS NOT NULL
WINDOW largest_first AS (ORDER BY b.revenue_at_risk DESC, customer_id)
QUALIFY cumulative_at_risk <= 0.8 * sum(b.revenue_at_risk) OVER ()
