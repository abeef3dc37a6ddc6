SELECT dataset, column_name, coalesce(lines, 0) AS line_count, coalesce(lost, 0) AS destroyed_count,
    coalesce(lost / lines, 0) AS destroyed_share, destroyed_count * 20 > line_count AS breached
FROM checked_columns
LEFT JOIN (SELECT dataset, column_name, count(*) AS lines FROM raw_cells GROUP BY ALL) USING (dataset, column_name)
LEFT JOIN (SELECT dataset, column_name, count(*) AS lost FROM destroyed_cells GROUP BY ALL) USING (dataset, column_name)
