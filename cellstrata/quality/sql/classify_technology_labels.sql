SELECT dataset, raw_text,
    CASE WHEN dataset = 'towers' AND label IN ('1', '2', '3', '4', '5')
            THEN ['GSM', 'CDMA', 'UMTS', 'LTE', 'NR'][try_cast(label AS INTEGER)]
        WHEN dataset = 'towers' AND regexp_matches(label, 'LTE|4G') THEN 'LTE'
        WHEN dataset = 'call_tests' AND regexp_matches(label, 'VOLTE|VOICE LTE') THEN 'VOLTE'
        WHEN regexp_matches(label, 'NR|5G') THEN 'NR'
        WHEN regexp_matches(label, 'LTE|4G') THEN 'LTE'
        WHEN regexp_matches(label, 'UMTS|3G') OR dataset = 'call_tests' AND contains(label, 'HSPA') THEN 'UMTS'
        WHEN regexp_matches(label, 'GSM|2G') OR dataset = 'call_tests' AND contains(label, 'EDGE') THEN 'GSM'
        WHEN dataset IN ('network_logs', 'towers') AND contains(label, 'CDMA') THEN 'CDMA'
        ELSE 'OTHER' END AS technology,
    count(*) AS line_count
FROM (
    SELECT *, upper(regexp_replace(raw_text, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS label
    FROM (
        SELECT 'network_logs' AS dataset, network_type AS raw_text FROM network_logs
        UNION ALL SELECT 'call_tests', call_test_technology FROM call_tests
        UNION ALL SELECT 'towers', radio FROM towers
        UNION ALL SELECT 'network_events_raw', network_type FROM network_events_raw
    )
)
GROUP BY ALL
