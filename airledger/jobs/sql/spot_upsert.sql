-- uses: last_lines
SELECT omd_id, min(delivery_date) OVER spot AS first_delivery, delivery_date AS last_delivery,
       line_id, network, calendar_spotdate, imps_000, imps_000_actual_c3, spot_rate,
       NOT is_newest AS withdrawn
FROM last_lines
WINDOW spot AS (PARTITION BY omd_id)
QUALIFY delivery_date = max(delivery_date) OVER spot
