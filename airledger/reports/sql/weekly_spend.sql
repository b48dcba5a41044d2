-- uses: classed_spots
SELECT date_trunc('week', calendar_spotdate)::DATE AS calendar_week,
       sum(net_rate)::DECIMAL(25,5) AS total_tv_spend,
       sum(imps_000)::DECIMAL(25,5) AS total_imps,
       sum(net_rate) FILTER (weekly_class = 'NTV')::DECIMAL(25,5) AS ntv_spend,
       sum(net_rate) FILTER (weekly_class = 'DRTV')::DECIMAL(25,5) AS drtv_spend,
       sum(imps_000) FILTER (weekly_class = 'NTV')::DECIMAL(25,5) AS ntv_imps,
       sum(imps_000) FILTER (weekly_class = 'DRTV')::DECIMAL(25,5) AS drtv_imps
FROM classed_spots
WHERE calendar_spotdate >= '2017-09-01'
GROUP BY ALL
