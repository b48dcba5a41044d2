-- uses: costs_by_period
SELECT w.first_day AS calendar_week, w.tv_spend, w.nmuv_tv_visits, w.tv_registrations, w.tv_signups,
       w.tv_kits_sold, w.total_orders, w.cpo, w.cpk, w.cps, earlier.cpo AS cpo_year_before
FROM costs_by_period w
LEFT JOIN costs_by_period earlier ON earlier.unit = w.unit AND earlier.first_day = w.first_day - 364
WHERE w.unit = 'week'
