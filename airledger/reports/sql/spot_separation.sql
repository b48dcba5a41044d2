-- uses: newest_spots
SELECT line_id, uniform_network, air_time, spot_rate, lag(line_id) OVER aired AS previous_line_id,
       date_diff('second', lag(air_time) OVER aired, air_time) AS gap_seconds,
       coalesce(isci = lag(isci) OVER aired, false) AS same_creative
FROM newest_spots
WHERE uniform_network IS NOT NULL AND air_time IS NOT NULL
WINDOW aired AS (PARTITION BY uniform_network ORDER BY air_time, line_id)
QUALIFY gap_seconds < 900
