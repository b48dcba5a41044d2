-- uses: newest_spots, newest_attribution
SELECT line_id, air_time,
       count(*) FILTER (servertimemst < air_time) AS visits_before,
       count(*) FILTER (servertimemst >= air_time) AS visits_after,
       visits_after - visits_before AS excess_visits,
       vendor_lift
FROM newest_spots
LEFT JOIN (SELECT omd_id, avg(lift_total) AS vendor_lift FROM newest_attribution GROUP BY ALL)
    USING (omd_id)
LEFT JOIN (SELECT servertimemst FROM fact_visits WHERE siteid = 3713 AND spidervisit = 0)
    ON servertimemst >= air_time - INTERVAL 300 SECOND
    AND servertimemst < air_time + INTERVAL 300 SECOND
WHERE air_time IS NOT NULL
GROUP BY line_id, air_time, vendor_lift
