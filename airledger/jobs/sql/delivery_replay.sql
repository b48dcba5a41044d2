-- uses: publish_gate, attribution_values
WITH turns AS (
    SELECT *, max(delivery_date) FILTER (approved) OVER (ORDER BY delivery_date) AS loaded_delivery
    FROM (SELECT DISTINCT delivery_date, approved FROM publish_gate)
), loads AS (
    SELECT *, (SELECT max(a.delivery_date) FROM attribution_values a
               WHERE a.delivery_date <= loaded_delivery) AS attribution_date
    FROM turns
), masters AS (
    SELECT l.delivery_date, spot_rate AS net_rate, lift_total, true AS present
    FROM loads l
    JOIN spot_values s ON s.delivery_date = loaded_delivery
    LEFT JOIN attribution_values a ON a.delivery_date = attribution_date AND a.omd_id = s.omd_id
    UNION ALL
    SELECT delivery_date, net_spend, NULL, true FROM loads, legacy_spots
)
SELECT delivery_date, approved, loaded_delivery, count(present) AS row_count,
       count(lift_total) AS attributed_rows, sum(net_rate)::DECIMAL(25,5) AS spend
FROM turns LEFT JOIN masters USING (delivery_date)
GROUP BY ALL
