-- uses: spot_values
SELECT line_id, v.spot_date, v.calendar_spotdate, v.week_of, v."month", v.calendar_month,
       (list_count([t.spot_date, t.calendar_spotdate, t.week_of, t."month", t.calendar_month])
        - list_count([v.spot_date, v.calendar_spotdate, v.week_of, v."month", v.calendar_month])
       )::INTEGER AS unreadable
FROM spot_values v JOIN spot_text t USING (line_id)
