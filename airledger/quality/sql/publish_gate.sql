-- uses: last_ten_days
WITH figures AS (
    SELECT delivery_date,
           unnest(['latest_date', 'recent_spots', 'recent_imps', 'recent_spend']) AS check_name,
           unnest([
               (delivery_date - any_value(latest_date.latest_spot_date))::DECIMAL(25,5),
               coalesce(sum(number_spots), 0)::DECIMAL(25,5),
               coalesce(sum(total_imps_000), 0)::DECIMAL(25,5),
               coalesce(sum(total_spot_rate), 0)::DECIMAL(25,5)
           ]) AS observed
    FROM latest_date LEFT JOIN last_ten_days USING (delivery_date)
    GROUP BY delivery_date
), judged AS (
    SELECT *, if(check_name = 'latest_date', observed BETWEEN 0 AND 14, observed > 0) IS TRUE
              AS passed
    FROM figures
)
SELECT *, bool_and(passed) OVER (PARTITION BY delivery_date) AS approved FROM judged
