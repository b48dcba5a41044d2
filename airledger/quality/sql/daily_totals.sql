-- uses: spot_values
SELECT delivery_date, calendar_spotdate, count(omd_id) AS number_spots,
       coalesce(sum(imps_000), 0)::DECIMAL(25,5) AS total_imps_000,
       coalesce(sum(spot_rate), 0)::DECIMAL(25,5) AS total_spot_rate
FROM spot_values
WHERE delivery_date IS NOT NULL AND calendar_spotdate IS NOT NULL
GROUP BY ALL
