-- The newest delivery's spots, each with its air time.
-- uses: spot_values
SELECT *, CASE WHEN regexp_full_match(spot_starttime, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
               THEN calendar_spotdate + spot_starttime::TIME END AS air_time
FROM spot_values
WHERE is_newest
