-- uses: union_feeds
SELECT spot_date, min(n) AS first_row, max(n) AS last_row, count(*) AS spots
FROM (SELECT spot_date, row_number() OVER (ORDER BY spot_date NULLS LAST) AS n FROM union_feeds)
GROUP BY spot_date
