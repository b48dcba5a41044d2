WITH files AS (
    SELECT 'spot_deliveries' AS source_table, file_name FROM spot_deliveries
    UNION ALL SELECT 'attribution_deliveries', file_name FROM attribution_deliveries
    UNION ALL SELECT 'early_delivery_lines', file_name FROM early_delivery_lines
), dated AS (
    SELECT source_table, file_name, count(*) AS line_count,
           try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS named,
           CASE WHEN year(named) BETWEEN 1900 AND 2099 THEN named END AS delivery_date
    FROM files
    GROUP BY source_table, file_name
)
SELECT source_table, file_name, delivery_date, strftime(delivery_date, '%Y_%m_%d') AS stamp,
       line_count,
       coalesce(delivery_date = max(delivery_date) OVER (PARTITION BY source_table), false)
           AS is_newest
FROM dated
