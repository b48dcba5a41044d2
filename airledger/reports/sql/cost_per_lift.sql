-- uses: current_feed_load
WITH buys AS (
    SELECT message, uniform_network, daypart, count(*) AS spots,
           sum(spot_rate)::DECIMAL(25,5) AS spend, sum(COLUMNS('^lift_'))::DECIMAL(25,5)
    FROM current_feed_load
    WHERE spot_rate IS NOT NULL AND lift_total IS NOT NULL AND outlier IS DISTINCT FROM 'Y'
    GROUP BY ALL
), costed AS (
    SELECT *, CASE WHEN spend > 0 AND lift_total > 0
                   THEN (spend * 100000)::HUGEINT / (lift_total * 100000)::HUGEINT
              END AS cost_per_lift
    FROM buys
)
SELECT *, CASE WHEN cost_per_lift IS NOT NULL
               THEN rank() OVER (PARTITION BY message ORDER BY cost_per_lift NULLS LAST)
          END AS cost_rank
FROM costed
