-- uses: union_feeds
SELECT grouping(month_of, uniform_network, daypart, message)::INTEGER AS rolled_up,
       month_of, uniform_network, daypart, message, count(*) AS spots,
       sum(net_rate)::DECIMAL(25,5) AS spend, sum(imps_000_best_available)::DECIMAL(25,5) AS imps,
       spend::DOUBLE / nullif(imps, 0) AS cpm
FROM (SELECT *, date_trunc('month', calendar_spotdate)::DATE AS month_of FROM union_feeds)
GROUP BY CUBE (month_of, uniform_network, daypart, message)
HAVING spots > 0
