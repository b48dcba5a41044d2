-- uses: conversions_by_period
SELECT first_day AS month_of, tv_kits_sold
FROM conversions_by_period
WHERE unit = 'month' AND 'sale' IN facts
