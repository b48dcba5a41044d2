-- uses: daily_totals, latest_date
SELECT delivery_date, calendar_spotdate,
       row_number() OVER (PARTITION BY delivery_date ORDER BY calendar_spotdate)::INTEGER
           AS day_number,
       number_spots, total_imps_000, total_spot_rate, latest_spot_date
FROM (
    SELECT * FROM daily_totals
    QUALIFY row_number() OVER (PARTITION BY delivery_date ORDER BY calendar_spotdate DESC) <= 10
)
JOIN latest_date USING (delivery_date)
