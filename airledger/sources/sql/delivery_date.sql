-- uses: delivery_catalog
SELECT source_table, delivery_date, stamp, count(*) AS files, sum(line_count)::BIGINT AS line_count
FROM delivery_catalog
GROUP BY ALL
