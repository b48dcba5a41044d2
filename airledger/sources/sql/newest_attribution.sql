-- uses: attribution_values
SELECT line_id AS attribution_line_id, omd_id, lift_total, lift_acom, lift_dna, outlier,
       outlier_category
FROM attribution_values
WHERE is_newest
