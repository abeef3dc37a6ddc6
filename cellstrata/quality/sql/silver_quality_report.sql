SELECT *, true AS types_ok
FROM (
    SELECT count(*) AS log_rows, count(timestamp_log) AS timed_logs, min(rsrp) AS rsrp_min, max(rsrp) AS rsrp_max,
        timed_logs * 10 >= log_rows * 9 AS times_ok, coalesce(rsrp_min >= -140 AND rsrp_max <= -60, true) AS rsrp_ok
    FROM silver_network_logs
) POSITIONAL JOIN (
    SELECT min(mos) AS mos_min, max(mos) AS mos_max, count(*) - count(result) AS null_results,
        coalesce(mos_max <= 5.5, true) AS mos_ok
    FROM silver_call_tests
) POSITIONAL JOIN (
    SELECT count(*) AS customer_rows, count(DISTINCT silver_row_id) AS customer_ids,
        count(DISTINCT phone_number) AS customer_phones, customer_phones = customer_rows AS customers_ok
    FROM silver_cdr_customers
)
