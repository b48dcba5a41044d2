-- Every delivered spot with its delivery, and with missing values as null.
-- uses: delivery_catalog
SELECT line_id, file_name, delivery_date, is_newest,
       list_filter(
           [COLUMNS(s.* EXCLUDE (line_id, file_name))],
           lambda v: v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan')
       )[1]
FROM spot_deliveries s JOIN delivery_catalog USING (file_name)
WHERE source_table = 'spot_deliveries'
