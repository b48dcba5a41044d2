-- Spend and impressions per day, week, month and quarter.
-- uses: union_feeds
SELECT unit, first_day, COLUMNS('_spend|_imps')::DECIMAL(25,5)
FROM (
    SELECT unit, date_trunc(unit, calendar_spotdate)::DATE AS first_day,
           sum(net_rate) AS tv_spend, sum(imps_000) AS total_imps,
           sum(net_rate) FILTER (message = 'ACOM') AS acom_spend,
           sum(imps_000) FILTER (message = 'ACOM') AS acom_imps,
           sum(net_rate) FILTER (message = 'DNA') AS dna_spend,
           sum(imps_000) FILTER (message = 'DNA') AS dna_imps,
           sum(net_rate) FILTER (message = 'DUAL') AS dual_spend,
           sum(imps_000) FILTER (message = 'DUAL') AS dual_imps,
           sum(net_rate) FILTER (buy_type_category ILIKE 'fixed') AS ntv_spend,
           sum(net_rate) FILTER (buy_type_category = 'DR') AS drtv_spend,
           sum(imps_000) FILTER (buy_type_category ILIKE 'fixed') AS ntv_imps,
           sum(imps_000) FILTER (buy_type_category = 'DR') AS drtv_imps
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS unit FROM union_feeds)
    GROUP BY ALL
)
