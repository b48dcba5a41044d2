-- The master's rows with the class that the weekly report gives them.
-- uses: union_feeds
SELECT *, CASE
    WHEN c_b_s = 'National Cable' AND buy_type_category = 'DR' THEN 'DRTV'
    WHEN c_b_s = 'National Cable' AND buy_type_category ILIKE 'fixed' THEN 'NTV'
    WHEN c_b_s IN ('National Broadcast', 'Syndication')
         AND (buy_type_category ILIKE 'fixed' OR buy_type_category ILIKE 'dr') THEN 'NTV'
    ELSE 'neither'
END AS weekly_class
FROM union_feeds
