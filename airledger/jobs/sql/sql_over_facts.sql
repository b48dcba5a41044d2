-- uses: union_feeds
WITH spend AS (
    SELECT day::DATE AS day, coalesce(sum(net_rate), 0) AS spend
    FROM generate_series(DATE '2016-03-01', DATE '2018-06-24', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN union_feeds ON calendar_spotdate = day::DATE
    GROUP BY ALL
), days AS (
    SELECT day, spend * (SELECT count(*) FROM spend)::INT > (SELECT sum(spend) FROM spend) AS heavy
    FROM spend
), facts(fact_table, day, promotionid) AS (
    SELECT 'fact_visits', servertimemst::DATE, firstpromotionid FROM fact_visits
    UNION ALL SELECT 'fact_registrant', registrationdate::DATE, externalregistrantpromotionid
              FROM fact_registrant
    UNION ALL SELECT 'fact_subscription', signupcreatedate::DATE, promotionid FROM fact_subscription
    UNION ALL SELECT 'fact_netsales', ordercreatedate::DATE, promotionid FROM fact_netsales
)
SELECT fact_table, subchannel, count(*) FILTER (heavy) AS heavy_rows,
       count(*) FILTER (NOT heavy) AS other_rows,
       heavy_rows / (SELECT nullif(count(*), 0) FROM days WHERE heavy)
           / nullif(other_rows / (SELECT nullif(count(*), 0) FROM days WHERE NOT heavy), 0)
           AS heavy_index
FROM facts JOIN days USING (day) JOIN dim_promotion USING (promotionid)
GROUP BY fact_table, subchannel
