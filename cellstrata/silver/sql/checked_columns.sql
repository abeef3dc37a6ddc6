-- The columns that can quarantine a line, in the order in which they are reported.
SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
FROM (VALUES
    ('network_logs', [
        'rsrp', 'rsrq', 'sinr', 'pci', 'downlink_mbps', 'uplink_mbps', 'velocity_kmh', 'latitude', 'longitude']),
    ('cdr_customers', [
        'account_length', 'vmail_message', 'day_mins', 'day_calls', 'day_charge', 'eve_mins', 'eve_calls',
        'eve_charge', 'night_mins', 'night_calls', 'night_charge', 'intl_mins', 'intl_calls', 'intl_charge',
        'custserv_calls', 'churn']),
    ('call_tests', [
        'signal_dbm', 'speed_m_s', 'distance_from_site_m', 'call_test_duration_s', 'call_test_setup_time_s',
        'mos', 'date_of_test']),
    ('towers', [
        'mcc', 'net', 'area', 'cell', 'unit', 'lon', 'lat', 'range_m', 'samples', 'changeable', 'average_signal'])
) AS listed(dataset, names)
