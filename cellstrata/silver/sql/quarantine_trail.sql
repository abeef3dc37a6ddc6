-- The quarantine audit without its row ids, whose form is free.
SELECT dataset, line_id, line_number, 'bronze/' || dataset || '/' AS source_file,
    'Numeric cleaning produced null from non-null raw values in columns: '
        || string_agg(column_name, ', ' ORDER BY place) AS error_description,
    TIMESTAMP '2026-02-11 00:00:00' AS loaded_at
FROM destroyed_cells
JOIN (
    SELECT dataset, line_id, 1 + row_number() OVER (PARTITION BY dataset ORDER BY line_id) AS line_number
    FROM raw_cells GROUP BY dataset, line_id
) USING (dataset, line_id)
GROUP BY dataset, line_id, line_number
