-- uses: current_feed_load
SELECT uniform_network, property, ln(avg(imps_000)) AS log_audience,
       ln(sum(spot_rate)::DOUBLE / sum(imps_000)) AS log_cpm,
       ln(sum(lift_total)::DOUBLE / sum(imps_000)) AS log_response
FROM current_feed_load
WHERE spot_rate > 0 AND imps_000 > 0 AND lift_total > 0
  AND uniform_network IS NOT NULL AND property IS NOT NULL
GROUP BY ALL
