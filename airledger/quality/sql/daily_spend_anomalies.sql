-- Two extra decimals make room for both halvings, so the medians are exact.
-- uses: daily_totals
WITH days AS (
    SELECT calendar_spotdate, total_spot_rate AS spend
    FROM daily_totals
    WHERE delivery_date = (SELECT max(delivery_date) FROM spot_values)
), pairs AS (
    SELECT d.*, b.spend::DECIMAL(27,7) AS earlier,
           median(earlier) OVER (PARTITION BY d.calendar_spotdate) AS middle
    FROM days d
    LEFT JOIN days b ON d.calendar_spotdate - b.calendar_spotdate BETWEEN 1 AND 28
)
SELECT calendar_spotdate, spend, count(earlier)::INTEGER AS baseline_days,
       middle::DOUBLE AS median_spend, median(abs(earlier - middle))::DOUBLE AS median_deviation,
       count(earlier) >= 7 AND abs(spend - middle) > 5 * median(abs(earlier - middle)) AS is_anomaly
FROM pairs
GROUP BY calendar_spotdate, spend, middle
