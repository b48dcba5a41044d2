SELECT 'Ocean' AS agency_dsc, id::VARCHAR AS omd_id, network[:250] AS network,
       property[:250] AS property, property_starttime[:50] AS program_starttime,
       property_endtime[:50] AS program_endtime, NULL::VARCHAR AS program_aired,
       buy_type[:50] AS buy_type, dp[:15] AS dp, spotlength[:15] AS spotlength, spot_date,
       spot_starttime[:50] AS spot_starttime, c_b_s[:50] AS c_b_s, isci[:50] AS isci,
       daypart[:50] AS daypart, broadcast_week, broadcast_month,
       broadcast_quarter[:15] AS "quarter",
       uniform_network[:250] AS uniform_network, airing_type[:50] AS airing_type,
       isci_adjusted[:50] AS isci_adjusted, creative_title[:200] AS creative_title,
       spot[:5] AS spot,
       buy_type_category[:150] AS buy_type_category, celebrity[:200] AS celebrity,
       wdytya_premiere[:100] AS wdytya_premiere, adu[:10] AS adu, NULL::VARCHAR AS paid_unit,
       broadcast_year[:10] AS broadcast_year, dow[:50] AS broadcast_dow, adj_impressions,
       product[:50] AS product, message[:50] AS message, media_schedule[:50] AS media_schedule,
       broadcast_rerun[:50] AS "repeat", calendar_spotdate, calendar_month,
       calendar_dow[:100] AS calendar_dow, imps_000, "position", nothing AS pod_position,
       funded_by[:50] AS funded_by, grps, net_spend AS net_rate, full_rate, spend AS rate,
       creative_campaign, nothing AS grps_live_sd, nothing AS imps_000_live_sd,
       nothing AS grps_actual_c3, nothing AS imps_000_actual_c3, NULL::VARCHAR AS feed,
       NULL::VARCHAR AS live_telecast, NULL::VARCHAR AS genre_program,
       network_tier[:150] AS network_tier, NULL::VARCHAR AS genre_network,
       NULL::VARCHAR AS creative_title_uniform, nothing AS grps_best_available,
       imps_000 AS imps_000_best_available, nothing AS lift_total, nothing AS lift_acom,
       nothing AS lift_dna, NULL::VARCHAR AS outlier, NULL::VARCHAR AS outlier_category
FROM (SELECT *, NULL::DECIMAL(15,5) AS nothing FROM legacy_spots)
