-- uses: newest_spots
SELECT network, air_time, l.n AS legacy_rows, c.n AS current_rows,
       l.spend::DECIMAL(25,5) AS legacy_spend, c.spend::DECIMAL(25,5) AS current_spend
FROM (
    SELECT network, calendar_spotdate + try_cast(spot_starttime AS TIME) AS air_time,
           count(*) AS n, sum(net_spend) AS spend
    FROM legacy_spots
    WHERE regexp_full_match(spot_starttime, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
    GROUP BY ALL
) l
JOIN (SELECT network, air_time, count(*) AS n, sum(spot_rate) AS spend
      FROM newest_spots GROUP BY ALL) c
    USING (network, air_time)
