-- uses: union_feeds
SELECT agency_dsc, omd_id, imps_000, imps_000_best_available FROM union_feeds
