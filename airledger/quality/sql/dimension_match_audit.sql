WITH targets(fact_table, key_column, dimension) AS (VALUES
    ('fact_visits', 'siteid', 'site'),
    ('fact_visits', 'useragentstring', 'useragent'),
    ('fact_visits', 'entrypagenameid', 'entrypage'),
    ('fact_visits', 'firstpromotionid', 'promotion'),
    ('fact_visits', 'entryusertypeid', 'usertype'),
    ('fact_registrant', 'registrationsiteid', 'site'),
    ('fact_registrant', 'externalregistrantpromotionid', 'promotion'),
    ('fact_subscription', 'programinid', 'program'),
    ('fact_subscription', 'promotionid', 'promotion'),
    ('fact_subscription', 'subscriptiontypeid', 'subscriptiontype'),
    ('fact_subscription', 'countryid', 'country'),
    ('fact_netsales', 'promotionid', 'promotion'),
    ('fact_netsales', 'productid', 'product'),
    ('fact_netsales', 'siteid', 'site')
), facts AS (
    SELECT 'fact_visits' AS fact_table, * FROM fact_visits
    UNION ALL BY NAME SELECT 'fact_registrant' AS fact_table, * FROM fact_registrant
    UNION ALL BY NAME SELECT 'fact_subscription' AS fact_table, * FROM fact_subscription
    UNION ALL BY NAME SELECT 'fact_netsales' AS fact_table, * FROM fact_netsales
), pointers AS (
    SELECT *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM facts)
    UNPIVOT INCLUDE NULLS (id FOR key_column IN (COLUMNS(* EXCLUDE (fact_table))))
), members AS (
    SELECT 'useragent' AS dimension, useragentstring AS id FROM dim_useragent
    UNION ALL SELECT 'promotion', promotionid::VARCHAR FROM dim_promotion
    UNION ALL SELECT 'product', productid::VARCHAR FROM dim_product
    UNION ALL SELECT dim_name, CASE dim_name
        WHEN 'site' THEN siteid WHEN 'entrypage' THEN entrypagenameid
        WHEN 'usertype' THEN usertypeid
        WHEN 'program' THEN programinid WHEN 'subscriptiontype' THEN subscriptiontypeid
        WHEN 'country' THEN countryid
    END::VARCHAR FROM dim_lookup
)
SELECT fact_table, key_column, count(present) AS fact_rows, count(present) - count(id) AS null_keys,
       count(id) - count(matches) AS unmatched, count(*) FILTER (matches > 1) AS multiplied,
       coalesce(sum(matches - 1), 0)::BIGINT AS extra_rows
FROM targets
LEFT JOIN pointers USING (fact_table, key_column)
LEFT JOIN (SELECT *, count(*) AS matches FROM members GROUP BY ALL) USING (dimension, id)
GROUP BY ALL
