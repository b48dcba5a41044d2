-- Within a run of consecutive deliveries with equal values, age plus rank stays the same.
-- uses: last_lines, delivery_sequence
SELECT omd_id,
       row_number() OVER (PARTITION BY omd_id ORDER BY min(delivery_date))::INTEGER
           AS version_number,
       min(delivery_date) AS valid_from, last(next_date ORDER BY delivery_date) AS valid_to,
       calendar_spotdate, spot_rate, imps_000_best_available
FROM (
    SELECT *, age + row_number() OVER (
        PARTITION BY omd_id, calendar_spotdate, spot_rate, imps_000_best_available
        ORDER BY delivery_date
    ) AS run
    FROM last_lines JOIN delivery_sequence USING (delivery_date)
)
GROUP BY omd_id, calendar_spotdate, spot_rate, imps_000_best_available, run
