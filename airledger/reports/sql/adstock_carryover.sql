-- uses: union_feeds
WITH on_air AS (
    SELECT {uniform_network: uniform_network, message: message} AS series,
           calendar_spotdate AS aired, sum(imps_000) AS imps
    FROM union_feeds
    WHERE calendar_spotdate IS NOT NULL AND imps_000 > 0
    GROUP BY ALL
), days AS (
    SELECT series,
           unnest(generate_series(min(aired), max(aired), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM on_air
    GROUP BY series
)
SELECT series.uniform_network, series.message, calendar_day,
       coalesce(sum(imps) FILTER (aired = calendar_day), 0)::DECIMAL(25,5) AS imps,
       sum(imps::DOUBLE * pow(0.9, calendar_day - aired)) AS adstock
FROM days JOIN on_air USING (series)
WHERE aired <= calendar_day
GROUP BY ALL
