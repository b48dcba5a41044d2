-- uses: latest_date
SELECT delivery_date, latest_spot_date AS delivered_latest,
       first_value(latest_spot_date) OVER (ORDER BY delivery_date DESC) AS loaded_latest,
       (loaded_latest - delivered_latest)::INTEGER AS days_apart,
       coalesce(days_apart = 0, false) AS is_fresh
FROM latest_date
