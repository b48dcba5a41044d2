-- uses: spot_values
WITH aired AS (
    SELECT *, CASE WHEN regexp_full_match(spot_starttime, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                   THEN calendar_spotdate - (hour(spot_starttime::TIME) < 6)::INTEGER END AS on_air
    FROM spot_values
    WHERE delivery_date IS NOT NULL
), compared AS (
    SELECT delivery_date, line_id, unnest([
        ['spot_date', spot_date::VARCHAR, on_air::VARCHAR],
        ['week_of', week_of::VARCHAR, (on_air + 1 - isodow(on_air)::INTEGER)::VARCHAR],
        ['month', "month"::VARCHAR, strftime(on_air + 7 - isodow(on_air)::INTEGER, '%Y-%m-01')],
        ['broadcast_dow', broadcast_dow, dayname(on_air)],
        ['calendar_month', calendar_month::VARCHAR, strftime(calendar_spotdate, '%Y-%m-01')],
        ['calendar_dow', calendar_dow, dayname(calendar_spotdate)]
    ]) AS field
    FROM aired
)
SELECT delivery_date, line_id, field[1] AS column_name, field[2] AS delivered, field[3] AS expected
FROM compared
WHERE delivered <> expected
