-- The export's rows, without their numbers, once the newest early delivery is the feed.
-- uses: project_columns, surrogate_key
SELECT * FROM project_columns WHERE agency_dsc = 'Ocean'
UNION ALL BY NAME
SELECT 'OMD' AS agency_dsc, network, property, property_starttime AS program_starttime,
       property_endtime AS program_endtime, buy_type, dp, spotlength, spot_date, spot_starttime,
       c_b_s, week_of AS broadcast_week, replace(creative_title, '^', '') AS creative_title,
       buy_type_category, product, message, calendar_spotdate, imps_000, "position",
       spot_rate AS net_rate
FROM surrogate_key
