-- uses: conversion_events
SELECT date_trunc('week', happened)::DATE AS calendar_week, subchannel,
       sum(signups)::BIGINT AS signups, sum(subscriptions)::BIGINT AS subscriptions
FROM conversion_events
WHERE fact = 'signup'
GROUP BY ALL
