-- uses: union_feeds
SELECT c_b_s, daypart, count(*) AS spots, list_sort(list(net_rate::DOUBLE / imps_000)) AS cpms
FROM union_feeds
WHERE net_rate > 0 AND imps_000 > 0
GROUP BY ALL
