-- Every delivered spot with its dates and numbers read.
-- uses: spot_text
SELECT COLUMNS(lambda c: NOT regexp_matches(
           c, 'spot_?date|week_of|month|imps_000|grps|position|adj_impressions|spot_rate')),
       list_transform([COLUMNS('spot_?date|week_of|month')], lambda v: CASE
           WHEN regexp_full_match(v, '\d\d?/\d\d?/(19|20)\d\d') THEN try_strptime(v, '%m/%d/%Y')
           WHEN regexp_full_match(v, '\d\d?/\d\d?/\d\d')
               THEN try_strptime(v[:-3] || '20' || v[-2:], '%m/%d/%Y')
           WHEN regexp_full_match(v, '(19|20)\d\d-\d\d-\d\d') THEN try_strptime(v, '%Y-%m-%d')
       END)[1]::DATE,
       list_transform(
           [replace(COLUMNS('imps_000|grps|position|adj_impressions|spot_rate'), ',', '')],
           lambda v: CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)')
                          THEN try_cast(try_cast(v AS DECIMAL(38,5)) AS DECIMAL(15,5)) END
       )[1]
FROM spot_text
