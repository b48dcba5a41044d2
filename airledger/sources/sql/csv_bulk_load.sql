-- uses: early_fields
SELECT file_name, c[1] AS network, c[2] AS property, c[3] AS omd_id,
       c[4] AS property_starttime, c[5] AS property_endtime, c[6] AS buy_type, c[7] AS dp,
       c[8] AS spotlength, dates[1] AS spot_date, c[10] AS spot_starttime, c[11] AS c_b_s,
       c[12] AS clearance, dates[2] AS week_of, c[14] AS creative_title, c[15] AS buy_type_category,
       c[16] AS product, c[17] AS message, dates[3] AS calendar_spotdate, numbers[1] AS imps_000,
       numbers[2] AS "position", numbers[3] AS spot_rate
FROM (
    SELECT file_name,
           list_transform(cells, lambda v: replace(v, chr(65533), '^')) AS c,
           list_transform([cells[9], cells[13], cells[18]], lambda v: CASE
               WHEN regexp_full_match(v, '\d\d?/\d\d?/(19|20)\d\d') THEN try_strptime(v, '%m/%d/%Y')
           END::DATE) AS dates,
           list_transform(cells[19:21], lambda v: CASE
               WHEN regexp_full_match(replace(v, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')
               THEN try_cast(try_cast(replace(v, ',', '') AS DECIMAL(38,5)) AS DECIMAL(15,5))
           END) AS numbers
    FROM early_fields
    WHERE NOT is_header AND line_text <> ''
)
QUALIFY bool_and(coalesce(
    len(c) = 21
    AND list_count(dates) = list_count([c[9], c[13], c[18]])
    AND list_count(numbers) = list_count(c[19:21]),
    false
)) OVER (PARTITION BY file_name)
