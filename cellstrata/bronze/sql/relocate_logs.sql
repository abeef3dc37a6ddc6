SELECT silver_row_id,
    39.5 + 0.4 * (latitude - min(latitude) OVER ()) / nullif(max(latitude) OVER () - min(latitude) OVER (), 0)
        AS scaled_latitude,
    -9.0 + 0.4 * (longitude - min(longitude) OVER ()) / nullif(max(longitude) OVER () - min(longitude) OVER (), 0)
        AS scaled_longitude,
    latitude + 21.6336 AS moved_latitude, longitude - 92.2071 AS moved_longitude,
    TIMESTAMP '2026-01-20' + (timestamp_log - min(timestamp_log) OVER ()) AS shifted_time
FROM silver_network_logs
