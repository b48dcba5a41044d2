SELECT siteid, date_trunc('hour', servertimemst) AS hour_of, count(*) AS visits,
       count(*) FILTER (bouncedvisit = 1) AS bounced,
       count(*) FILTER (bouncedvisit = 0 AND visittraffictype = 'core brand') AS core_visits,
       count(*) FILTER (bouncedvisit = 0 AND visittraffictype = 'dna brand') AS dna_visits
FROM (SELECT DISTINCT * FROM fact_visits)
WHERE servertimemst IS NOT NULL AND spidervisit = 0 AND visitnumber <> 0
GROUP BY ALL
