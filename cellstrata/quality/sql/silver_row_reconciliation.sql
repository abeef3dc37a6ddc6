WITH kept_lines AS (
    SELECT dataset, line_id,
        numbers['rsrp'] NOT BETWEEN -140 AND -60 OR numbers['rsrq'] NOT BETWEEN -30 AND 2
            OR numbers['sinr'] NOT BETWEEN -25 AND 25 AS changed
    FROM kept_log_lines
    UNION ALL
    SELECT dataset, line_id,
        numbers['signal_dbm'] NOT BETWEEN -140 AND -30 OR numbers['mos'] NOT BETWEEN 1 AND 5
            OR numbers['speed_m_s'] < 0 OR numbers['distance_from_site_m'] < 0
    FROM kept_test_lines
    UNION ALL
    SELECT dataset, line_id,
        numbers['lat'] NOT BETWEEN 38 AND 42 OR numbers['lon'] NOT BETWEEN -10 AND -7
            OR numbers['average_signal'] NOT BETWEEN -140 AND 0 OR try_cast(trunc(numbers['range_m']) AS INTEGER) < 0
    FROM kept_tower_lines
    UNION ALL
    SELECT dataset, max(line_id), false FROM sound_lines
    WHERE dataset = 'cdr_customers' GROUP BY dataset, texts['phone_number']
), fates AS (
    SELECT dataset, changed,
        CASE WHEN numbers IS NULL THEN 'quarantined'
            WHEN dataset = 'network_logs' AND numbers['latitude'] + numbers['longitude'] IS NULL THEN 'no_coordinates'
            WHEN dataset IN ('network_logs', 'call_tests') AND parsed_time IS NULL THEN 'no_time'
            WHEN kept_lines.line_id IS NULL THEN 'superseded'
            ELSE 'kept' END AS fate
    FROM (SELECT DISTINCT dataset, line_id FROM raw_cells)
    LEFT JOIN sound_lines USING (dataset, line_id)
    LEFT JOIN kept_lines USING (dataset, line_id)
)
SELECT dataset, count(fate) AS lines_in,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'no_coordinates') AS no_coordinates,
    count(*) FILTER (fate = 'no_time') AS no_time,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (changed) AS clipped
FROM (SELECT DISTINCT dataset FROM checked_columns) LEFT JOIN fates USING (dataset)
GROUP BY dataset
