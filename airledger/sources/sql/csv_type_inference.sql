-- uses: early_fields, usual_layout
WITH header_columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS ordinal,
           unnest(names) AS column_name, usual
    FROM early_fields, usual_layout
    WHERE is_header
), records AS (
    SELECT * FROM early_fields WHERE NOT is_header AND line_text <> '' AND len(cells) <= len(names)
)
SELECT file_name, ordinal, column_name,
       count(line_id) - count(cells[ordinal]) AS missing_values,
       CASE WHEN count(line_id) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(coalesce(cells[ordinal], ''), '[+-]?\d{1,18}'))
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cells[ordinal], '[+-]?(\d+\.?\d*|\.\d+)')) IS NOT FALSE
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       any_value(usual[ordinal]) IS NOT DISTINCT FROM column_name AS in_place
FROM header_columns LEFT JOIN records USING (file_name)
GROUP BY file_name, ordinal, column_name
