WITH stored AS (
    SELECT max(last_silver_watermark) FROM streaming_checkpoints WHERE job_name = 'bronze_to_silver_network_events'
), earlier AS (
    SELECT *, false AS inserted FROM validated_events
    WHERE ingested_at <= (FROM stored)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, ingest_batch_id DESC) = 1 AND accepted
), offered AS (
    SELECT *, true AS inserted FROM validated_events
    WHERE ingested_at > coalesce((FROM stored), to_timestamp(0)) - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, ingest_batch_id DESC) = 1 AND accepted
)
SELECT event_id, phone_number, device_id, network_type, rsrp, sinr, latitude, longitude, event_time, ingested_at,
    inserted
FROM (FROM earlier UNION ALL FROM offered ANTI JOIN earlier USING (event_id))
