SELECT event_id, phone_number, device_id, network_type, rsrp, sinr, latitude, longitude, event_time, ingested_at
FROM validated_events
WHERE message_id IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, ingest_batch_id DESC) = 1 AND accepted
