SELECT message_id, body IS NOT NULL AS readable,
    body ->> 'event_id' AS event_id, body ->> 'phone_number' AS phone_number,
    body ->> 'device_id' AS device_id, body ->> 'network_type' AS network_type,
    try_cast(json_extract(body, 'rsrp')::VARCHAR AS DOUBLE) AS rsrp,
    try_cast(json_extract(body, 'sinr')::VARCHAR AS DOUBLE) AS sinr,
    try_cast(json_extract(body, 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast(json_extract(body, 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    body ->> 'event_time' AS event_time
FROM (
    SELECT message_id, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
        THEN try_cast(payload AS JSON) END AS body
    FROM network_events
)
