-- uses: spot_text, attribution_values, early_records
SELECT source_table, delivery_date, omd_id, count(*) AS occurrences, count(*) - 1 AS surplus,
       min(line_id) AS first_line_id
FROM (
    SELECT 'spot_deliveries' AS source_table, delivery_date, omd_id, line_id FROM spot_text
    UNION ALL SELECT 'attribution_deliveries', delivery_date, omd_id, line_id
              FROM attribution_values
    UNION ALL SELECT 'early_delivery_lines', delivery_date, c[3], line_id FROM early_records
)
WHERE delivery_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
