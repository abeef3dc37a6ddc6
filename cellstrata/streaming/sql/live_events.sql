-- The accepted messages, with those that are equal in all nine fields taken once.
SELECT * FROM validated_events
WHERE accepted AND message_id IN (
    SELECT min(message_id) FROM decode_topic_messages
    GROUP BY event_id, phone_number, device_id, network_type, rsrp, sinr, latitude, longitude, event_time
)
