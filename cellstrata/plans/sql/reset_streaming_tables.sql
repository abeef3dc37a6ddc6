WITH landed AS (
    FROM validated_events WHERE message_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time_raw DESC NULLS LAST, message_id DESC) = 1
), synced AS (
    SELECT 'cdr_customers' AS table_name, count(*) AS synced_rows FROM silver_cdr_customers
    UNION ALL SELECT 'network_events_raw', count(*) FROM landed
    UNION ALL SELECT 'streaming_checkpoints', 1
    UNION ALL SELECT 'network_events_clean', count(*) FROM landed WHERE accepted
    UNION ALL SELECT 'network_events_hourly', count(DISTINCT (floor(epoch(event_time) / 3600), network_type))
        FROM landed WHERE accepted AND event_time >= TIMESTAMPTZ '2026-01-29 00:00:00+00'
)
SELECT stage, table_name, if(stage LIKE '%synced' OR table_name = 'cdr_customers', synced_rows, 0) AS row_count
FROM (SELECT unnest(['synced', 'emptied', 'resynced', 'recreated']) AS stage, * FROM synced)
