-- uses: newest_spots
SELECT date_trunc('week', calendar_spotdate)::DATE AS calendar_week,
       sum(spot_rate)::DECIMAL(25,5) AS total_tv_spend,
       sum(imps_000)::DECIMAL(25,5) AS total_imps,
       sum(spot_rate) FILTER (national)::DECIMAL(25,5) AS ntv_spend,
       sum(spot_rate) FILTER (direct)::DECIMAL(25,5) AS drtv_spend,
       sum(imps_000) FILTER (national)::DECIMAL(25,5) AS ntv_imps,
       sum(imps_000) FILTER (direct)::DECIMAL(25,5) AS drtv_imps
FROM (
    SELECT *, c_b_s = 'National Cable' AND category = 'DR' AS direct, CASE
        WHEN c_b_s = 'National Cable' THEN category ILIKE 'fixed'
        WHEN c_b_s IN ('National Broadcast', 'Syndication')
            THEN category ILIKE 'fixed' OR category ILIKE 'dr'
    END AS national
    FROM (
        SELECT calendar_spotdate, spot_rate, imps_000, buy_type_category AS category, c_b_s
        FROM newest_spots
        UNION ALL
        SELECT calendar_spotdate, net_spend, imps_000, buy_type_category, c_b_s FROM legacy_spots
    )
)
WHERE calendar_spotdate >= '2017-09-01'
GROUP BY ALL
