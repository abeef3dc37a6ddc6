-- The lines without a destroyed cell, with their texts and numbers by column, their flag, time and technology.
SELECT dataset, line_id, file_day, texts, numbers, flag, parsed_time, technology
FROM (
    SELECT dataset, line_id, file_day, map(list(column_name), list(filled)) AS texts,
        max(raw_text) FILTER (column_name IN ('network_type', 'call_test_technology', 'radio')) AS label
    FROM raw_cells GROUP BY ALL
) AS line
JOIN (
    SELECT dataset, line_id, map(list(column_name), list(number_value)) AS numbers FROM number_cells GROUP BY ALL
) USING (dataset, line_id)
LEFT JOIN (SELECT dataset, line_id, flag FROM boolean_cells) USING (dataset, line_id)
LEFT JOIN (SELECT dataset, line_id, parsed_time FROM time_cells) USING (dataset, line_id)
ANTI JOIN destroyed_cells USING (dataset, line_id)
LEFT JOIN (SELECT dataset AS labelled, raw_text, technology FROM classify_technology_labels)
    ON labelled = dataset AND raw_text IS NOT DISTINCT FROM label
