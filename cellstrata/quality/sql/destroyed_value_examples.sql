SELECT dataset, column_name,
    (row_number() OVER (PARTITION BY dataset, column_name ORDER BY line_id))::INTEGER AS example_no,
    line_id, raw_text, count(*) OVER (PARTITION BY dataset, column_name) AS destroyed_count
FROM destroyed_cells
QUALIFY example_no <= 5
