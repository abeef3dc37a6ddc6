SELECT * FROM streaming_checkpoints WHERE job_name != 'bronze_to_silver_network_events'
UNION ALL
SELECT 'bronze_to_silver_network_events', coalesce(max(ingested_at), to_timestamp(0)),
    TIMESTAMPTZ '2026-01-28 12:20:00+00'
FROM incremental_bronze_to_silver
