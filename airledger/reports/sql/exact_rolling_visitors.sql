SELECT siteid, servertimemst::DATE + age::INTEGER AS visit_date,
       count(*) FILTER (age = 0) AS visits,
       count(DISTINCT visitorid) FILTER (age = 0) AS visitors_1d,
       count(DISTINCT visitorid) FILTER (age < 7) AS visitors_7d,
       count(DISTINCT visitorid) AS visitors_28d
FROM (SELECT *, unnest(range(28)) AS age FROM fact_visits)
WHERE spidervisit = 0 AND servertimemst IS NOT NULL AND siteid IS NOT NULL AND visitorid IS NOT NULL
GROUP BY ALL
HAVING visits > 0
