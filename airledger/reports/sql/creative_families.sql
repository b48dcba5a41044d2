-- uses: union_feeds
WITH RECURSIVE coded AS (
    SELECT net_rate, list_filter(
        [COLUMNS('^isci')],
        lambda v: v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan')
    )[1]
    FROM union_feeds
), links AS (
    SELECT isci AS code, isci_adjusted AS other FROM coded
    UNION SELECT isci_adjusted, isci FROM coded
), reach(code, relative) AS (
    SELECT code, code FROM links WHERE code IS NOT NULL
    UNION
    SELECT reach.code, other FROM reach JOIN links ON links.code = relative WHERE other IS NOT NULL
)
SELECT code, min(relative) AS family_code, count(DISTINCT relative) AS family_size,
       count(isci) AS family_spots, coalesce(sum(net_rate), 0)::DECIMAL(25,5) AS family_spend
FROM reach LEFT JOIN coded ON isci = relative
GROUP BY code
