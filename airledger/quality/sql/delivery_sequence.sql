-- uses: latest_date
SELECT delivery_date, lag(delivery_date) OVER in_order AS previous_date,
       lead(delivery_date) OVER in_order AS next_date
FROM latest_date
WINDOW in_order AS (ORDER BY delivery_date)
