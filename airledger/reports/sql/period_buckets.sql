-- uses: union_feeds
SELECT calendar_spotdate AS calendar_day,
       date_trunc('week', calendar_spotdate)::DATE AS calendar_week,
       date_trunc('month', calendar_spotdate)::DATE AS month_of,
       date_trunc('quarter', calendar_spotdate)::DATE AS quarter_of,
       count(*) AS spots, sum(net_rate)::DECIMAL(25,5) AS spend
FROM union_feeds
GROUP BY ALL
