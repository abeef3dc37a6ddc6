-- The copy of each event that the first run to see its id has landed.
SELECT * REPLACE (
    if(received_at < TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-02-01 00:00:00+00',
        TIMESTAMPTZ '2026-02-05 00:20:00+00') AS ingested_at)
FROM validated_events JOIN network_events USING (message_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00', event_time_raw DESC NULLS LAST, message_id DESC) = 1
