WITH sides AS (
    SELECT line_id, if(number_value > -8.80e0, 'east', 'west') AS side
    FROM time_cells JOIN number_cells USING (dataset, line_id)
    WHERE number_cells.column_name = 'longitude' AND outcome = 'number'
        AND parsed_time::DATE BETWEEN DATE '2026-01-28' AND DATE '2026-01-30'
)
SELECT line_id, side,
    if(side = 'east' AND regexp_full_match(rsrp, '[+-]?\d{1,9} dBm'),
        try_cast(split_part(rsrp, ' ', 1) AS BIGINT) - 35 || ' dBm', rsrp) AS rsrp,
    if(side = 'east' AND regexp_full_match(rsrq, '[+-]?\d{1,9} dB'),
        try_cast(split_part(rsrq, ' ', 1) AS BIGINT) - 15 || ' dB', rsrq) AS rsrq,
    if(side = 'east', '0.0 km/h', velocity_kmh) AS velocity_kmh,
    if(side = 'west', '1.5 Mbps', downlink_mbps) AS downlink_mbps,
    if(side = 'west', '0.2 Mbps', uplink_mbps) AS uplink_mbps
FROM network_logs LEFT JOIN sides USING (line_id)
