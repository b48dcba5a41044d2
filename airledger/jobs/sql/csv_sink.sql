-- uses: current_feed_load
WITH fields AS (
    SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM current_feed_load
)
SELECT array_to_string(list_transform(record, lambda f: CASE
    WHEN f.text IS NULL THEN ''
    WHEN f.kind = 'DATE' THEN f.text[6:7] || '/' || f.text[9:10] || '/' || f.text[1:4]
    WHEN f.kind LIKE 'DECIMAL%' THEN f.text || '0'
    WHEN regexp_matches(f.text, '[,"\r\n]') THEN '"' || replace(f.text, '"', '""') || '"'
    ELSE f.text
END), ',') AS record_text
FROM (SELECT list_value(*COLUMNS(*)) AS record FROM fields)
