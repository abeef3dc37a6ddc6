SELECT min(number_value) FILTER (column_name = 'lat') AS tower_lat_min,
    max(number_value) FILTER (column_name = 'lat') AS tower_lat_max,
    min(number_value) FILTER (column_name = 'lon') AS tower_lon_min,
    max(number_value) FILTER (column_name = 'lon') AS tower_lon_max,
    coalesce(tower_lat_min >= 39 AND tower_lat_max <= 40, true) AS towers_in_region,
    (SELECT count(*) FROM towers WHERE status = 'DOWN') AS down_lines,
    (SELECT min(parsed_time) FROM time_cells WHERE dataset = 'network_logs') AS log_time_min,
    (SELECT max(parsed_time) FROM time_cells WHERE dataset = 'network_logs') AS log_time_max,
    min(number_value) FILTER (column_name = 'latitude') AS log_lat_min,
    max(number_value) FILTER (column_name = 'latitude') AS log_lat_max,
    coalesce(log_lat_max <= 40, true) AS logs_in_region,
    (SELECT count(*) FROM call_tests WHERE call_test_result = 'DROP') AS drop_lines,
    EXISTS (FROM call_tests WHERE contains(mos, ',')) AS mos_has_comma,
    (SELECT count(*) FROM cdr_customers)
        - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_id, file_day, ingested_at) FROM cdr_customers))
        AS billing_duplicates,
    (SELECT avg(if(flag, 100, 0)) FROM boolean_cells WHERE column_name = 'churn') AS churn_rate_pct
FROM number_cells
