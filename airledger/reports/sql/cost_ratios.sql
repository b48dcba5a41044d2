-- uses: costs_by_period
SELECT first_day AS quarter_of, tv_spend, nmuv_tv_visits, tv_registrations, tv_signups,
       tv_kits_sold, total_orders, cpo, cpk, cps
FROM costs_by_period
WHERE unit = 'quarter'
