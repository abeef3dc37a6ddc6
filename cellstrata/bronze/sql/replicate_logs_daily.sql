SELECT silver_row_id, day_offset, timestamp_log + to_days(day_offset) AS timestamp_log,
    phone_number, rsrp, latitude, longitude
FROM silver_network_logs JOIN campaign_days ON timestamp_log + to_days(day_offset) <= TIMESTAMP '2026-02-04 23:59:59'
