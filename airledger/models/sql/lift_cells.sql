-- The totals that the lift factors are fitted to.
-- uses: current_feed_load
SELECT uniform_network, daypart, spotlength, sum(imps_000)::DECIMAL(25,5) AS imps,
       sum(lift_total)::DECIMAL(25,5) AS lift
FROM current_feed_load
WHERE imps_000 > 0 AND lift_total > 0 AND outlier = 'N'
  AND uniform_network IS NOT NULL AND daypart IS NOT NULL AND spotlength IS NOT NULL
GROUP BY ALL
