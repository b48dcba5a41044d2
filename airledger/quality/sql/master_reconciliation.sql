-- uses: union_feeds
SELECT agency_dsc, date_trunc('month', calendar_spotdate)::DATE AS month_of,
       count(*) FILTER (side = 'source') AS source_rows,
       coalesce(sum(net_rate) FILTER (side = 'source'), 0)::DECIMAL(25,5) AS source_spend,
       count(*) FILTER (side = 'master') AS master_rows,
       coalesce(sum(net_rate) FILTER (side = 'master'), 0)::DECIMAL(25,5) AS master_spend,
       (master_spend - source_spend)::DECIMAL(25,5) AS excess_spend
FROM (
    SELECT 'master' AS side, agency_dsc, calendar_spotdate, net_rate FROM union_feeds
    UNION ALL SELECT 'source', 'Ocean', calendar_spotdate, net_spend FROM legacy_spots
    UNION ALL SELECT 'source', 'OMD', calendar_spotdate, spot_rate FROM newest_spots
)
GROUP BY agency_dsc, month_of
