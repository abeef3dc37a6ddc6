SELECT row_number() OVER (ORDER BY parsed_time, texts['phone_number'] NULLS LAST) AS silver_row_id,
    parsed_time AS date_of_test,
    CASE WHEN numbers['signal_dbm'] IS NOT NULL
        THEN least(greatest(numbers['signal_dbm'], -140), -30) END AS signal_dbm,
    if(numbers['speed_m_s'] < 0, 0, numbers['speed_m_s']) AS speed_m_s,
    if(numbers['distance_from_site_m'] < 0, 0, numbers['distance_from_site_m']) AS distance_from_site_m,
    numbers['call_test_duration_s'] AS duration_s,
    numbers['call_test_setup_time_s'] AS setup_time_s,
    flag AS result,
    CASE WHEN numbers['mos'] IS NOT NULL THEN least(greatest(numbers['mos'], 1), 5) END AS mos,
    texts['phone_number'] AS phone_number,
    technology = 'GSM' AS tech_ohe_gsm, technology = 'UMTS' AS tech_ohe_umts, technology = 'LTE' AS tech_ohe_lte,
    technology = 'VOLTE' AS tech_ohe_volte, technology = 'NR' AS tech_ohe_nr, technology = 'OTHER' AS tech_ohe_other
FROM kept_test_lines
