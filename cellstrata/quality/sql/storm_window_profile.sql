WITH storm_results AS (
    SELECT call_test_result FROM time_cells JOIN call_tests USING (line_id)
    WHERE dataset = 'call_tests' AND parsed_time BETWEEN TIMESTAMP '2026-01-28' AND TIMESTAMP '2026-01-30'
)
SELECT min(parsed_time)::DATE AS first_log_day, max(parsed_time)::DATE AS last_log_day,
    ((epoch_ms(max(parsed_time)) - epoch_ms(min(parsed_time))) // 86400000)::INTEGER AS span_days,
    EXISTS (FROM network_logs WHERE contains(rsrp, 'dBm')) AS rsrp_has_unit,
    (SELECT count(*) FROM towers) AS tower_lines,
    (SELECT count(*) FROM towers WHERE status = 'DOWN') AS down_lines,
    (SELECT count(*) FROM storm_results) AS storm_tests,
    (SELECT count(*) FROM storm_results WHERE call_test_result = 'DROP') AS storm_drops
FROM time_cells
WHERE dataset = 'network_logs'
