-- uses: spend_by_period
SELECT first_day AS month_of, * EXCLUDE (unit, first_day) FROM spend_by_period WHERE unit = 'month'
