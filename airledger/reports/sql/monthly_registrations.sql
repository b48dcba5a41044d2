-- uses: conversions_by_period
SELECT first_day AS month_of, tv_registrations
FROM conversions_by_period
WHERE unit = 'month' AND 'registration' IN facts
