SELECT dataset, raw_text, parsed_time, day_first_time, destroyed, count(*) AS line_count FROM time_cells GROUP BY ALL
