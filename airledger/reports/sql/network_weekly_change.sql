-- uses: union_feeds
SELECT *,
       last(COLUMNS('spend|imps') IGNORE NULLS) OVER so_far::DOUBLE
           / nullif(lag(COLUMNS('spend|imps') IGNORE NULLS) OVER so_far, 0) - 1 AS "\0_pct_change"
FROM (
    SELECT uniform_network, message, date_trunc('week', calendar_spotdate)::DATE AS calendar_week,
           sum(net_rate)::DECIMAL(25,5) AS spend, sum(imps_000)::DECIMAL(25,5) AS imps
    FROM union_feeds
    WHERE calendar_spotdate IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY uniform_network, message ORDER BY calendar_week)
