-- Every checked value of every spot delivery. fits is null if the value is missing.
-- uses: spot_text
WITH cells AS (
    SELECT line_id, delivery_date, row_position, column_name, cell
    FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_date ORDER BY line_id) - 1
                  AS row_position
        FROM spot_text
        WHERE delivery_date IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name
        IN (COLUMNS(* EXCLUDE (line_id, delivery_date, is_newest, row_position)))
    )
), tested AS (
    SELECT *, coalesce(cell, '') AS v, CASE
        WHEN column_name = 'program_starttime'
            THEN regexp_full_match(v, '\d\d?:\d\d:\d\d[[:space:]][AP]M')
        WHEN column_name = 'program_endtime'
            THEN regexp_matches(v, '^\d\d?:\d\d:\d\d[[:space:]][AP]M')
        WHEN column_name = 'spot_starttime' THEN regexp_matches(v, '^\d\d?:\d\d:\d\d')
        WHEN column_name = 'spotlength' THEN regexp_matches(v, '^:(15|20|30|60)')
        WHEN column_name IN ('spot_date', 'calendar_spotdate', 'week_of')
            THEN regexp_matches(v, '^\d\d?/\d\d?/\d\d')
        WHEN column_name = 'buy_type' THEN regexp_matches(v, '^(U|S|PE)')
        WHEN column_name = 'dp' THEN regexp_matches(v, '^[ABCDFLMNOPSWX]')
        WHEN column_name = 'c_b_s'
            THEN regexp_matches(v, '^(National Cable|National Broadcast|Syndication)')
        WHEN column_name = 'airing_type' THEN regexp_matches(v, '^(Cable|Broadcast|Syndication)')
        WHEN column_name IN ('product', 'message') THEN regexp_matches(v, '^(DUAL|DNA|ACOM)')
        WHEN column_name = 'network_tier'
            THEN regexp_matches(v, '^(small|medium|large|Syndication)')
        WHEN regexp_matches(column_name, '^(spot_rate|adj_impressions|grps|imps_000)')
            THEN regexp_matches(replace(v, ',', ''), '^\d+\.*\d+')
    END AS matched
    FROM cells
)
SELECT * EXCLUDE (v, matched), CASE WHEN cell IS NOT NULL THEN matched END AS fits
FROM tested
WHERE matched IS NOT NULL
