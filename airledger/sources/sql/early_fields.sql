-- Every early line split into unquoted fields (null if its quoting is broken), beside its header's.
-- uses: delivery_catalog
WITH split AS (
    SELECT line_id, file_name, delivery_date, is_newest, line_text, CASE
        WHEN line_text = '' THEN []
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS fields
    FROM early_delivery_lines JOIN delivery_catalog USING (file_name)
    WHERE source_table = 'early_delivery_lines'
)
SELECT *,
       row_number() OVER file = 1 AS is_header,
       coalesce(first_value(fields) OVER file, []) AS names,
       list_transform(fields, lambda v: CASE
           WHEN v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan') THEN v
       END) AS cells
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
