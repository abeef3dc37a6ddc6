WITH kept AS (
    SELECT dataset, line_id, file_day, texts, numbers, parsed_time
    FROM sound_lines JOIN line_days USING (dataset, line_id) JOIN daily_load_gate USING (dataset, file_day)
    WHERE accepted AND (dataset != 'network_logs' OR numbers['latitude'] + numbers['longitude'] IS NOT NULL)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dataset, if(dataset = 'network_logs', line_id, 0),
        parsed_time, texts['phone_number'], texts['snapshot_date'], try_cast(trunc(numbers['unit']) AS BIGINT),
        [try_cast(trunc(numbers[part]) AS INTEGER) FOR part IN ['mcc', 'net', 'area', 'cell']])
)
SELECT dataset, file_day, own_day, accepted, count(*) AS landed_lines,
    count(damaged) FILTER (accepted) AS quarantined_lines, count(survives) AS silver_rows
FROM line_days
JOIN (SELECT DISTINCT dataset, line_id, file_day FROM raw_cells) USING (dataset, line_id)
JOIN daily_load_gate USING (dataset, file_day)
LEFT JOIN (SELECT DISTINCT dataset, line_id, true AS damaged FROM destroyed_cells) USING (dataset, line_id)
LEFT JOIN (SELECT dataset, line_id, true AS survives FROM kept) USING (dataset, line_id)
GROUP BY ALL
