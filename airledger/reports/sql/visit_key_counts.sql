SELECT key_column, key_value, count(*) AS visits,
       sum(count(*)) OVER (PARTITION BY key_column)::BIGINT AS all_visits
FROM (SELECT visitorid::VARCHAR AS visitorid, useragentstring FROM fact_visits)
UNPIVOT (key_value FOR key_column IN (visitorid, useragentstring))
GROUP BY key_column, key_value
