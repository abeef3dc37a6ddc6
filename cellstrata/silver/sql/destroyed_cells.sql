-- The cells that held something which cleaning could not read.
SELECT dataset, line_id, file_day, column_name, place, raw_text
FROM (FROM number_cells UNION ALL BY NAME FROM boolean_cells UNION ALL BY NAME FROM time_cells)
JOIN checked_columns USING (dataset, column_name)
WHERE destroyed
