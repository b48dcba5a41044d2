-- uses: union_feeds
WITH site_visits AS (
    SELECT visitorid, servertimemst, min(servertimemst) OVER (PARTITION BY visitorid) AS started
    FROM fact_visits
    WHERE siteid = 3713 AND spidervisit = 0 AND visitorid IS NOT NULL AND servertimemst IS NOT NULL
), airings AS (
    SELECT calendar_spotdate + try_cast(spot_starttime AS TIME) AS aired, min(message) AS message
    FROM union_feeds
    WHERE calendar_spotdate IS NOT NULL
      AND regexp_full_match(spot_starttime, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
    GROUP BY ALL
), members AS (
    SELECT visitorid, date_trunc('month', started)::DATE AS cohort_month,
           (started < aired + INTERVAL 600 SECOND) IS TRUE AS after_spot,
           if(after_spot, airings.message, NULL) AS message,
           date_diff('month', cohort_month, date_trunc('month', servertimemst))::INT AS months_since
    FROM site_visits ASOF LEFT JOIN airings ON started >= aired
), sized AS (
    SELECT *, count(DISTINCT visitorid) OVER (PARTITION BY cohort_month, after_spot, message)
              AS cohort_visitors
    FROM members
)
SELECT cohort_month, after_spot, message, months_since, cohort_visitors,
       count(DISTINCT visitorid) AS active_visitors, count(*) AS visits,
       count(DISTINCT visitorid) / cohort_visitors AS retention
FROM sized
GROUP BY cohort_month, after_spot, message, months_since, cohort_visitors
