-- uses: csv_scan
SELECT row_number() OVER (ORDER BY line_id) AS omd_id, * EXCLUDE (omd_id, file_name)
FROM csv_scan
WHERE line_id IN (SELECT line_id FROM early_records WHERE is_newest)
