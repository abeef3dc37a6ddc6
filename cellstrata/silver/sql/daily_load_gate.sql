WITH days AS (
    SELECT dataset, file_day, count(DISTINCT line_id) AS line_count FROM raw_cells GROUP BY ALL
), damage AS (
    SELECT dataset, file_day, count(DISTINCT line_id) AS damaged FROM destroyed_cells GROUP BY ALL
), breaches AS (
    SELECT dataset, file_day, arg_min(column_name, place) AS first_breach
    FROM (SELECT dataset, file_day, column_name, place, count(*) AS lost FROM destroyed_cells GROUP BY ALL)
    JOIN days USING (dataset, file_day)
    WHERE lost * 20 > line_count
    GROUP BY ALL
)
SELECT dataset, file_day, line_count, coalesce(damaged, 0) AS bad_lines, first_breach, first_breach IS NULL AS accepted,
    if(accepted, line_count - bad_lines, 0) AS passed_lines
FROM days LEFT JOIN damage USING (dataset, file_day) LEFT JOIN breaches USING (dataset, file_day)
