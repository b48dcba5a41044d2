-- Spend, conversions and their ratios, for every period that has visits.
-- uses: conversions_by_period, spend_by_period
SELECT * EXCLUDE (facts), tv_signups + tv_kits_sold AS total_orders,
       tv_spend::DOUBLE / nullif(total_orders, 0) AS cpo,
       tv_spend::DOUBLE / nullif(tv_kits_sold, 0) AS cpk,
       tv_spend::DOUBLE / nullif(tv_signups, 0) AS cps
FROM conversions_by_period LEFT JOIN spend_by_period USING (unit, first_day)
WHERE 'visit' IN facts
