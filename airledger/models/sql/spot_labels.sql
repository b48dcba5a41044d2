-- The labels of the three spot models, and the side of the cutoff that each spot aired on.
-- uses: newest_spots, newest_attribution
SELECT line_id,
       CASE WHEN calendar_spotdate < '2018-01-01' THEN 'train'
            WHEN calendar_spotdate >= '2018-01-01' THEN 'test' END AS side,
       avg(lift_total) FILTER (outlier = 'N') AS lift,
       CASE WHEN bool_or(outlier = 'Y') THEN true WHEN bool_or(outlier = 'N') THEN false END
           AS is_outlier,
       imps_000 AS booked_imps,
       CASE WHEN imps_000_actual_c3 > 0 THEN imps_000_actual_c3 END AS actual_imps
FROM newest_spots LEFT JOIN newest_attribution USING (omd_id)
GROUP BY ALL
