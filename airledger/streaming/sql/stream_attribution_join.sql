-- uses: spot_values, attribution_values
SELECT s.line_id AS spot_line_id, a.line_id AS attribution_line_id, delivery_date, omd_id,
       calendar_spotdate, spot_rate, lift_total, lift_acom, lift_dna, outlier
FROM spot_values s JOIN attribution_values a USING (delivery_date, omd_id)
