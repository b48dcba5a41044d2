-- uses: newest_spots, newest_attribution
SELECT omd_id,
       CASE WHEN a.n IS NULL THEN 'no_attribution' WHEN s.n IS NULL THEN 'no_spot'
            ELSE 'repeated' END
           AS status,
       coalesce(s.n, 0) AS spot_rows, coalesce(a.n, 0) AS attribution_rows,
       spend::DECIMAL(25,5) AS spend, lift::DECIMAL(25,5) AS lift
FROM (SELECT omd_id, count(*) AS n, sum(spot_rate) AS spend FROM newest_spots GROUP BY ALL) s
FULL JOIN (SELECT omd_id, count(*) AS n, sum(lift_total) AS lift
           FROM newest_attribution GROUP BY ALL) a
    USING (omd_id)
WHERE omd_id IS NOT NULL AND (spot_rows <> 1 OR attribution_rows <> 1)
