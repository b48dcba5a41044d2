-- uses: conversions_by_period
SELECT first_day AS month_of, nmuv_tv_visits, nmuv_tv_acom_visits, nmuv_tv_dna_visits
FROM conversions_by_period
WHERE unit = 'month' AND 'visit' IN facts
