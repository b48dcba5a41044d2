-- Every attribution row with its delivery, and with its values read.
-- uses: delivery_catalog
SELECT line_id, delivery_date, is_newest,
       list_filter(
           [COLUMNS('omd_id|outlier')],
           lambda v: v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan')
       )[1],
       list_transform(
           [replace(COLUMNS('lift_'), ',', '')],
           lambda v: CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)')
                          THEN try_cast(try_cast(v AS DECIMAL(38,5)) AS DECIMAL(15,5)) END
       )[1]
FROM attribution_deliveries JOIN delivery_catalog USING (file_name)
WHERE source_table = 'attribution_deliveries'
