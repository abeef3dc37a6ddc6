SELECT row_number() OVER (ORDER BY parsed_time, texts['phone_number'] NULLS LAST, line_id) AS silver_row_id,
    parsed_time AS timestamp_log,
    texts['devicemake'] AS devicemake,
    texts['devicemodel'] AS devicemodel,
    texts['network_provider'] AS network_provider,
    technology = 'LTE' AS nt_ohe_lte, technology = 'GSM' AS nt_ohe_gsm, technology = 'UMTS' AS nt_ohe_umts,
    technology = 'NR' AS nt_ohe_nr, technology = 'CDMA' AS nt_ohe_cdma, technology = 'OTHER' AS nt_ohe_other,
    CASE WHEN numbers['rsrp'] IS NOT NULL THEN least(greatest(numbers['rsrp'], -140), -60) END AS rsrp,
    CASE WHEN numbers['rsrq'] IS NOT NULL THEN least(greatest(numbers['rsrq'], -30), 2) END AS rsrq,
    CASE WHEN numbers['sinr'] IS NOT NULL THEN least(greatest(numbers['sinr'], -25), 25) END AS sinr,
    numbers['pci'] AS pci,
    numbers['downlink_mbps'] AS downlink_mbps,
    numbers['uplink_mbps'] AS uplink_mbps,
    numbers['velocity_kmh'] AS velocity_kmh,
    numbers['latitude'] AS latitude,
    numbers['longitude'] AS longitude,
    texts['phone_number'] AS phone_number
FROM kept_log_lines
