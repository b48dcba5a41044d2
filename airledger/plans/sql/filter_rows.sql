SELECT * FROM fact_visits
WHERE servertimemst >= '2016-01-01' AND siteid = 3713 AND visitnumber <> 0 AND spidervisit = 0
