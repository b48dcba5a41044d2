-- uses: last_lines
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (line_id, file_name, delivery_date, is_newest))::VARCHAR
          FROM last_lines WHERE age <= 2)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (omd_id, age))))
), changes AS (
    SELECT omd_id, string_agg(field, ',' ORDER BY field) AS changed_columns
    FROM cells n JOIN cells o USING (omd_id, field)
    WHERE n.age = '1' AND o.age = '2' AND n.cell IS DISTINCT FROM o.cell
    GROUP BY omd_id
)
SELECT omd_id,
       CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'changed' END
           AS change_kind,
       changed_columns,
       max(spot_rate) FILTER (age = 2) AS old_rate, max(spot_rate) FILTER (age = 1) AS new_rate
FROM last_lines LEFT JOIN changes USING (omd_id)
WHERE age <= 2
GROUP BY omd_id, changed_columns
HAVING count(*) = 1 OR changed_columns IS NOT NULL
