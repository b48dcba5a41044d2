-- uses: spot_values, checked_values
SELECT delivery_date, count(DISTINCT file_name) AS files, count(*) AS row_count,
       count(*) - count(DISTINCT coalesce(omd_id, '')) AS surplus_ids,
       sum(blank)::BIGINT AS blanks, sum(wrong)::BIGINT AS errors,
       count(*) FILTER (wrong > 0) AS faulty_rows, max(spot_date) AS latest_spot_date
FROM spot_values
JOIN (
    SELECT line_id, count(*) FILTER (fits IS NULL) AS blank, count(*) FILTER (NOT fits) AS wrong
    FROM checked_values
    GROUP BY line_id
) USING (line_id)
GROUP BY delivery_date
