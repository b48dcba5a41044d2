-- uses: costs_by_period
SELECT first_day AS calendar_day, COLUMNS('^nmuv_'), COLUMNS('_spend|_imps'), tv_registrations,
       tv_signups, tv_subscriptions, tv_kits_sold
FROM costs_by_period
WHERE unit = 'day'
