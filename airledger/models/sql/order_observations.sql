-- The daily terms and outcomes of the order response model.
-- uses: conversions_by_period, spend_by_period
WITH days AS (
    SELECT DATE '2016-03-01' + n::INTEGER AS observed, n
    FROM generate_series(0, DATE '2018-06-24' - DATE '2016-03-01') numbers(n)
)
SELECT 1 AS intercept, n / 365 AS trend, (isodow(observed) > 5)::INTEGER AS weekend,
       coalesce(sum(acom_spend * pow(0.5, observed - s.first_day)), 0) / 1000 AS ACOM,
       coalesce(sum(dna_spend * pow(0.5, observed - s.first_day)), 0) / 1000 AS DNA,
       coalesce(sum(dual_spend * pow(0.5, observed - s.first_day)), 0) / 1000 AS DUAL,
       coalesce(tv_signups, 0) AS tv_signups, coalesce(tv_kits_sold, 0) AS tv_kits_sold
FROM days
LEFT JOIN conversions_by_period c ON c.unit = 'day' AND c.first_day = observed
LEFT JOIN spend_by_period s ON s.unit = 'day' AND observed - s.first_day BETWEEN 0 AND 13
GROUP BY observed, n, tv_signups, tv_kits_sold
