SELECT silver_row_id,
    regexp_replace(replace(
        round(COLUMNS(['mos', 'duration_s', 'setup_time_s', 'distance_from_site_m'])::VARCHAR::DECIMAL(38, 18),
            2)::VARCHAR,
        '.', ','), '0$', '')
FROM silver_call_tests
