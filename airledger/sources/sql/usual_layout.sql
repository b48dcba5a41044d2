SELECT ['network', 'property', 'omd_id', 'property_starttime', 'property_endtime', 'buy_type', 'dp',
        'spotlength', 'spot_date', 'spot_starttime', 'c_b_s', 'clearance', 'week_of',
        'creative_title', 'buy_type_category', 'product', 'message', 'calendar_spotdate',
        'imps_000', 'position', 'spot_rate'] AS usual
