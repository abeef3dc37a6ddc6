SELECT dataset, column_name, raw_text, outcome, number_value, count(*) AS line_count FROM number_cells GROUP BY ALL
