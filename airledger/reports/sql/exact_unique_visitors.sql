SELECT month_of, coalesce(visittraffictype, 'either') AS traffic, count(*) AS visits,
       count(DISTINCT visitorid) AS visitors
FROM (SELECT *, date_trunc('month', servertimemst)::DATE AS month_of FROM fact_visits)
WHERE servertimemst >= '2016-01-01' AND siteid = 3713 AND spidervisit = 0 AND bouncedvisit = 0
  AND visitorid IS NOT NULL AND visittraffictype IN ('core brand', 'dna brand')
GROUP BY CUBE (month_of, visittraffictype)
HAVING visits > 0
