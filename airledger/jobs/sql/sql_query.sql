-- uses: union_feeds
SELECT agency_dsc, date_trunc('quarter', calendar_spotdate)::DATE AS quarter_of, count(*) AS spots,
       count(DISTINCT uniform_network) AS networks, sum(net_rate)::DECIMAL(25,5) AS spend,
       sum(imps_000)::DECIMAL(25,5) AS imps
FROM union_feeds
WHERE calendar_spotdate >= '2016-01-01' AND message = 'DNA'
GROUP BY ALL
