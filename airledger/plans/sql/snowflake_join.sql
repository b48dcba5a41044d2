-- uses: conversion_events
SELECT date_trunc('week', happened)::DATE AS calendar_week, subchannel, sum(kits)::BIGINT AS kits
FROM conversion_events
WHERE fact = 'sale'
GROUP BY ALL
