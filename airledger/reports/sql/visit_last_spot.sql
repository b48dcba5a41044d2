-- uses: newest_spots
WITH winners AS (
    SELECT air_time, min(line_id) AS line_id FROM newest_spots GROUP BY air_time
), credited AS (
    SELECT line_id, visitorid, visittraffictype
    FROM fact_visits ASOF JOIN winners ON servertimemst >= air_time
    WHERE servertimemst < air_time + INTERVAL 600 SECOND AND siteid = 3713 AND spidervisit = 0
      AND visittraffictype IN ('core brand', 'dna brand')
)
SELECT line_id, air_time,
       count(*) FILTER (visittraffictype = 'core brand') AS core_visits,
       count(*) FILTER (visittraffictype = 'dna brand') AS dna_visits,
       count(DISTINCT visitorid) AS visitors
FROM newest_spots LEFT JOIN credited USING (line_id)
WHERE air_time IS NOT NULL
GROUP BY ALL
