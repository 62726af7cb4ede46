-- uses: offer_stakes
SELECT *, p0 * (1 - ceiling * (1 - exp(-8 * (level / 100)))) AS p1, margin * (p0 - p1) AS saved,
       margin * (level / 100) * (1 - p1) + outreach AS cost, saved - cost AS benefit
FROM (SELECT *, unnest(range(41)) AS level FROM offer_stakes)
