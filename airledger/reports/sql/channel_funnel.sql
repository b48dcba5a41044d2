-- uses: conversion_events
SELECT date_trunc('month', happened)::DATE AS month_of, subchannel,
       count(brand_traffic) AS visits, count(prospectid) AS registrations,
       coalesce(sum(signups), 0)::BIGINT AS signups,
       coalesce(sum(subscriptions), 0)::BIGINT AS subscriptions,
       coalesce(sum(kits), 0)::BIGINT AS kits
FROM conversion_events
WHERE happened >= '2016-01-01'
GROUP BY ALL
