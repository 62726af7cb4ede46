-- uses: priced_book
SELECT selection, segment, count(*) FILTER (place <= 20) AS top_accounts,
       sum(loss) FILTER (place <= 20) AS top_revenue_at_risk, sum(loss) AS revenue_at_risk,
       top_revenue_at_risk / nullif(sum(loss), 0) AS top_share
FROM (SELECT *, rank() OVER (PARTITION BY selection, segment ORDER BY loss DESC) AS place
      FROM (SELECT unnest(['all', 'segment']) AS selection, unnest([NULL, segment]) AS segment,
                   revenue_at_risk::BIGINT AS loss
            FROM priced_book))
GROUP BY selection, segment
