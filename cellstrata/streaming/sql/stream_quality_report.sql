SELECT *, if(bronze_duplicates + silver_duplicates + orphans > 0, 'ALERTA', 'OK') AS verdict
FROM (
    SELECT count(*) AS bronze_rows, count(DISTINCT event_id) AS bronze_ids,
        bronze_rows - bronze_ids AS bronze_duplicates
    FROM network_events_raw
) POSITIONAL JOIN (
    SELECT count(*) AS silver_rows, count(DISTINCT event_id) AS silver_ids,
        silver_rows - silver_ids AS silver_duplicates
    FROM clean_network_events
) POSITIONAL JOIN (
    SELECT count(DISTINCT event_id) AS orphans
    FROM network_events_raw ANTI JOIN clean_network_events USING (event_id)
    WHERE ingestion_timestamp >= TIMESTAMPTZ '2026-01-27 12:20:00+00'
)
