-- uses: early_records
WITH rules(column_name, pattern) AS (VALUES
    ('property_starttime', '^\d\d?:\d\d:\d\d[[:space:]][AP]M$'),
    ('property_endtime', '^\d\d?:\d\d:\d\d[[:space:]][AP]M'),
    ('spot_starttime', '^\d\d?:\d\d:\d\d'),
    ('spotlength', '^:(15|20|30)'),
    ('spot_date', '^\d\d?/\d\d?/\d{4}'),
    ('week_of', '^\d\d?/\d\d?/\d{4}'),
    ('buy_type', '^(U|S|PE)'),
    ('dp', '^[ABCDFLMNOPSWX]'),
    ('c_b_s', '^(National Cable|National Broadcast|Syndication)'),
    ('clearance', '^[Cc]leared'),
    ('product', '^(DUAL|DNA|ACOM)'),
    ('message', '^(DUAL|DNA|ACOM)')
)
SELECT delivery_date, column_name, count(*) FILTER (cell IS NULL) AS blanks,
       count(*) FILTER (NOT regexp_matches(cell, pattern)) AS errors,
       count(*) FILTER (regexp_matches(cell, pattern)) AS passes
FROM (SELECT delivery_date, unnest(usual) AS column_name, unnest(c) AS cell FROM early_records)
JOIN rules USING (column_name)
WHERE delivery_date IS NOT NULL
GROUP BY ALL
