-- uses: weekly_spend, costs_by_period
SELECT dataset, stamp, sheet, row_count, column_count, first_date, last_date
FROM (
    SELECT 'master_export' AS dataset, 1 AS sheet, count(*) AS row_count, 60 AS column_count,
           min(spot_date) AS first_date, max(spot_date) AS last_date
    FROM union_feeds
    UNION ALL
    SELECT 'weekly_grid', 2, count(*), 11, min(calendar_week), max(calendar_week) FROM weekly_spend
    UNION ALL
    SELECT 'monthly_grid', 3, count(*), 27, min(first_day), max(first_day)
    FROM costs_by_period WHERE unit = 'month'
), (
    SELECT DISTINCT stamp FROM delivery_catalog WHERE source_table = 'spot_deliveries' AND is_newest
)
