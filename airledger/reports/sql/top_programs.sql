-- uses: union_feeds
SELECT uniform_network, quarter_of,
       row_number() OVER (schedule ORDER BY spend DESC, property)::INTEGER AS place,
       property, spots, spend, spend::DOUBLE / nullif(sum(spend) OVER schedule, 0) AS spend_share
FROM (
    SELECT uniform_network, date_trunc('quarter', calendar_spotdate)::DATE AS quarter_of, property,
           count(*) AS spots, sum(net_rate)::DECIMAL(25,5) AS spend
    FROM union_feeds
    WHERE COLUMNS(['uniform_network', 'property', 'calendar_spotdate', 'net_rate']) IS NOT NULL
    GROUP BY ALL
)
WINDOW schedule AS (PARTITION BY uniform_network, quarter_of)
QUALIFY place <= 5
