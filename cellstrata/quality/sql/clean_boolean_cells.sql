SELECT column_name, raw_text, flag, destroyed, count(*) AS line_count FROM boolean_cells GROUP BY ALL
