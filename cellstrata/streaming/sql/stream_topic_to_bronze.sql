SELECT * FROM network_events_raw
UNION ALL
SELECT * EXCLUDE (message_id, readable), TIMESTAMPTZ '2026-02-05 00:20:00+00', 'run-1'
FROM decode_topic_messages ANTI JOIN network_events_raw USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time DESC NULLS LAST, message_id DESC) = 1
