-- TV-credited conversions per day, week, month and quarter, with the facts that have rows in it.
-- uses: conversion_events
SELECT unit, date_trunc(unit, happened)::DATE AS first_day, list(DISTINCT fact) AS facts,
       count(brand_traffic) AS nmuv_tv_visits,
       count(*) FILTER (brand_traffic = 'core brand') AS nmuv_tv_acom_visits,
       count(*) FILTER (brand_traffic = 'dna brand') AS nmuv_tv_dna_visits,
       CASE WHEN bool_or(fact = 'registration') THEN count(prospectid) FILTER (from_tv) END
           AS tv_registrations,
       sum(signups) FILTER (from_tv)::BIGINT AS tv_signups,
       sum(subscriptions) FILTER (from_tv)::BIGINT AS tv_subscriptions,
       sum(kits) FILTER (from_tv)::BIGINT AS tv_kits_sold
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS unit FROM conversion_events)
GROUP BY ALL
