-- uses: priced_book
SELECT *
FROM (SELECT segment, p, revenue_at_risk::BIGINT AS loss,
             unnest(['total', CASE WHEN tier IN ('Basic', 'Team', 'Scale', 'Premier', 'Dedicated')
                                   THEN lower(tier) ELSE 'other' END]) AS heading
      FROM priced_book)
PIVOT (avg(p) AS churn, sum(loss) AS at_risk
       FOR heading IN ('basic', 'team', 'scale', 'premier', 'dedicated', 'other', 'total'))
