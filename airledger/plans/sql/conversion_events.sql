-- Every fact row once per combination of matching dimension rows, with what it adds.
WITH events AS (
    SELECT 'visit' AS fact, servertimemst AS happened, subchannel,
           CASE WHEN visitorid IS NOT NULL AND bouncedvisit = 0
                     AND entryusertypeid IN (0, 5, 6, 7, 8, 10, 11)
                     AND visittraffictype IN ('core brand', 'dna brand')
                THEN visittraffictype END AS brand_traffic
    FROM fact_visits f
    JOIN dim_useragent USING (useragentstring)
    JOIN dim_promotion ON promotionid = firstpromotionid
    JOIN (SELECT siteid FROM dim_lookup WHERE dim_name = 'site') USING (siteid)
    JOIN (SELECT entrypagenameid FROM dim_lookup WHERE dim_name = 'entrypage')
        USING (entrypagenameid)
    JOIN (SELECT usertypeid FROM dim_lookup WHERE dim_name = 'usertype')
        ON usertypeid = entryusertypeid
    WHERE servertimemst >= '2016-01-01' AND siteid = 3713 AND visitnumber <> 0 AND spidervisit = 0

    UNION ALL BY NAME
    SELECT 'registration' AS fact, registrationdate AS happened, subchannel, prospectid
    FROM fact_registrant
    JOIN dim_promotion ON promotionid = externalregistrantpromotionid
    JOIN dim_lookup ON dim_name = 'site' AND siteid = registrationsiteid
    WHERE registrationsiteid = 3713

    UNION ALL BY NAME
    SELECT 'signup' AS fact, signupcreatedate AS happened, subchannel, signupquantity AS signups,
           CASE WHEN netbillthroughquantity > 0 THEN signupquantity END AS subscriptions
    FROM fact_subscription f
    JOIN dim_promotion USING (promotionid)
    JOIN dim_lookup t
        ON t.dim_name = 'subscriptiontype' AND t.subscriptiontypeid = f.subscriptiontypeid
    JOIN dim_lookup p ON p.dim_name = 'program' AND p.programinid = f.programinid
    JOIN dim_lookup c ON c.dim_name = 'country' AND c.countryid = f.countryid
    WHERE p.programinparentdescription = 'New' AND c.countrysubregiondescription = 'US'

    UNION ALL BY NAME
    SELECT 'sale' AS fact, ordercreatedate AS happened, subchannel, netsalesquantity AS kits
    FROM fact_netsales
    JOIN dim_promotion USING (promotionid)
    JOIN dim_product USING (productid)
    JOIN (SELECT sku FROM dim_lookup WHERE dim_name = 'kit') USING (sku)
    JOIN (SELECT siteid FROM dim_lookup WHERE dim_name = 'site') USING (siteid)
    WHERE siteid = 3713
)
SELECT *, subchannel IN ('Unknown', 'Direct', 'Paid Search Brand', 'Paid Search – Brand')
          OR (fact = 'signup' AND subchannel = 'Web Property') AS from_tv
FROM events
