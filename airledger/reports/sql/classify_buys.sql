-- uses: classed_spots
SELECT buy_type_category, c_b_s, weekly_class,
       CASE WHEN buy_type_category ILIKE 'fixed' THEN 'NTV'
            WHEN buy_type_category = 'DR' THEN 'DRTV'
            ELSE 'neither' END AS monthly_class,
       count(*) AS spots, sum(net_rate)::DECIMAL(25,5) AS spend,
       sum(imps_000)::DECIMAL(25,5) AS imps
FROM classed_spots
GROUP BY ALL
