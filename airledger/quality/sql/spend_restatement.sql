-- uses: delivery_sequence
SELECT d.delivery_date, date_trunc('month', calendar_spotdate)::DATE AS month_of,
       count(*) FILTER (s.delivery_date = d.delivery_date) AS spots,
       coalesce(sum(spot_rate) FILTER (s.delivery_date = d.delivery_date), 0)::DECIMAL(25,5)
           AS spend,
       CASE WHEN previous_date IS NOT NULL
            THEN count(*) FILTER (s.delivery_date = previous_date) END AS previous_spots,
       CASE WHEN previous_date IS NOT NULL
            THEN coalesce(sum(spot_rate) FILTER (s.delivery_date = previous_date), 0)
       END::DECIMAL(25,5) AS previous_spend,
       (spend - previous_spend)::DECIMAL(25,5) AS spend_change
FROM delivery_sequence d JOIN spot_values s ON s.delivery_date IN (d.delivery_date, previous_date)
WHERE calendar_spotdate IS NOT NULL
GROUP BY d.delivery_date, previous_date, month_of
