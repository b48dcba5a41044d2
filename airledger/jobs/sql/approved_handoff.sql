-- uses: publish_gate, attribution_values
WITH verdicts AS (
    SELECT DISTINCT delivery_date, approved,
           (SELECT max(a.delivery_date) FROM attribution_values a
            WHERE a.delivery_date <= publish_gate.delivery_date) AS attribution_date
    FROM publish_gate
)
SELECT v.delivery_date, approved, count(*) AS staged_records,
       sum(spot_rate)::DECIMAL(25,5) AS staged_spend,
       count(*) FILTER (approved) AS released_records,
       (sum(spot_rate) FILTER (approved))::DECIMAL(25,5) AS released_spend,
       (sum(lift_total) FILTER (approved))::DECIMAL(25,5) AS released_lift
FROM verdicts v
JOIN spot_values s ON s.delivery_date = v.delivery_date
LEFT JOIN attribution_values a ON a.delivery_date = attribution_date AND a.omd_id = s.omd_id
GROUP BY ALL
