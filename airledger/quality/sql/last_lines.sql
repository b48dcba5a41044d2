-- Each id's last line in each spot delivery, with the delivery's age in deliveries from 1.
-- uses: spot_values
SELECT *, dense_rank() OVER (ORDER BY delivery_date DESC) AS age
FROM spot_values
WHERE delivery_date IS NOT NULL
QUALIFY omd_id IS NOT NULL AND line_id = max(line_id) OVER (PARTITION BY delivery_date, omd_id)
