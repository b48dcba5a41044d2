-- uses: monthly_signups, monthly_kits, monthly_spend
SELECT month_of, tv_spend, tv_signups, tv_subscriptions, tv_kits_sold,
       tv_signups + tv_kits_sold AS total_orders,
       tv_spend::DOUBLE / nullif(total_orders, 0) AS cpo,
       tv_spend::DOUBLE / nullif(tv_kits_sold, 0) AS cpk,
       tv_spend::DOUBLE / nullif(tv_signups, 0) AS cps
FROM monthly_signups FULL JOIN monthly_kits USING (month_of)
LEFT JOIN monthly_spend USING (month_of)
WHERE month_of IS NOT NULL
