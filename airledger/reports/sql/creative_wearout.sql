-- uses: union_feeds
SELECT creative_title_uniform, calendar_week,
       ((calendar_week - min(calendar_week) OVER so_far) // 7)::INTEGER AS weeks_since_launch,
       spots, imps, sum(imps) OVER so_far::DECIMAL(25,5) AS cumulative_imps, response_rate
FROM (
    SELECT creative_title_uniform, date_trunc('week', calendar_spotdate)::DATE AS calendar_week,
           count(*) AS spots, coalesce(sum(imps_000), 0)::DECIMAL(25,5) AS imps,
           sum(lift_total) FILTER (rated)::DOUBLE / sum(imps_000) FILTER (rated) AS response_rate
    FROM (
        SELECT *, lift_total IS NOT NULL AND imps_000 > 0 AND outlier IS DISTINCT FROM 'Y' AS rated
        FROM union_feeds
    )
    WHERE agency_dsc = 'OMD' AND creative_title_uniform IS NOT NULL
      AND calendar_spotdate IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY creative_title_uniform ORDER BY calendar_week)
