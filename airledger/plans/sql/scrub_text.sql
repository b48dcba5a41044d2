-- uses: newest_spots
SELECT creative_title AS delivered_title,
       translate(creative_title, chr(65533) || '''', '^') AS feed_title,
       translate(creative_title, chr(65533) || '''^', '') AS master_title,
       count(*) AS spots
FROM newest_spots
GROUP BY creative_title
