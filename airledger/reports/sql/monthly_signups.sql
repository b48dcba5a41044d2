-- uses: conversions_by_period
SELECT first_day AS month_of, tv_signups, tv_subscriptions
FROM conversions_by_period
WHERE unit = 'month' AND 'signup' IN facts
