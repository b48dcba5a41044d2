-- The export's rows without their numbers.
-- uses: union_feeds
SELECT agency_dsc, network, uniform_network, genre_network, c_b_s, property, program_starttime,
       program_endtime, program_aired, genre_program, creative_campaign, creative_title,
       creative_title_uniform, buy_type, buy_type_category, funded_by, product, message, spot_date,
       calendar_spotdate, calendar_month, calendar_dow, spot_starttime, spotlength, broadcast_week,
       "quarter", broadcast_month, broadcast_dow, dp, daypart, "position", pod_position, isci,
       isci_adjusted, airing_type, spot, celebrity, wdytya_premiere, adu, paid_unit, media_schedule,
       "repeat", net_rate, rate, full_rate, imps_000_best_available, imps_000, imps_000_live_sd,
       imps_000_actual_c3, adj_impressions, grps_best_available, grps, grps_live_sd, grps_actual_c3,
       lift_total, lift_acom, lift_dna, outlier, outlier_category
FROM union_feeds
