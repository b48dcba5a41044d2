-- The master's rows without their numbers.
-- uses: conform_schema, current_feed_load
SELECT * REPLACE (replace(creative_title, '^', '') AS creative_title,
                  replace(creative_title_uniform, '^', '') AS creative_title_uniform)
FROM (
    SELECT * FROM conform_schema
    UNION ALL BY NAME
    SELECT 'OMD' AS agency_dsc,
           * RENAME (week_of AS broadcast_week, "month" AS broadcast_month, spot_rate AS net_rate)
    FROM current_feed_load
)
