-- uses: union_feeds
SELECT column_name, spelling,
       first_value(spelling) OVER (
           PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
       ) AS usual_spelling,
       count(*) AS spots, sum(net_rate)::DECIMAL(25,5) AS spend
FROM union_feeds
UNPIVOT (spelling FOR column_name IN (uniform_network, daypart, message, buy_type_category, c_b_s))
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
