SELECT event_id, count(*) OVER (PARTITION BY event_id) AS copies, ingested_at AS ingestion_timestamp,
    bad_phone, bad_time, no_position, no_rsrp
FROM validated_events
WHERE message_id IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, ingest_batch_id DESC) = 1 AND NOT accepted
