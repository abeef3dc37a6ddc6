SELECT tower_row_id, date_of_test::DATE AS test_day, count(*) AS test_count, count(*) FILTER (NOT result) AS drop_count,
    round(sum(if(result, 0, 100_000)) // count(*) / 10) / 100 AS drop_rate_pct,
    round(sum(replace(distance_from_site_m::VARCHAR::DECIMAL(38, 16)::VARCHAR, '.', '')::HUGEINT) FILTER (NOT result)
            // count(distance_from_site_m) FILTER (NOT result) // 10_000_000_000_000 / 10) / 100
        AS avg_critical_handover_dist_m
FROM (
    SELECT test.silver_row_id, date_of_test, result, distance_from_site_m, max(log.silver_row_id) AS log_row_id
    FROM silver_call_tests AS test JOIN silver_network_logs AS log USING (phone_number)
    WHERE timestamp_log::DATE = date_of_test::DATE AND timestamp_log <= date_of_test
    GROUP BY ALL
) JOIN nearest_tower USING (log_row_id)
GROUP BY ALL
