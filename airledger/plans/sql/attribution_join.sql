-- uses: newest_spots, newest_attribution
SELECT line_id, attribution_line_id, omd_id, spot_rate, lift_total, lift_acom, lift_dna, outlier,
       outlier_category
FROM newest_spots LEFT JOIN newest_attribution USING (omd_id)
