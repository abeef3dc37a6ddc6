-- Every landed row and every message, normalised and with its faults. Messages have a message_id.
SELECT event_id, regexp_replace(sent.phone_number, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS phone_number,
    regexp_replace(device_id, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS device_id,
    CASE WHEN regexp_matches(upper(network_type), 'NR|5G') THEN 'NR'
        WHEN regexp_matches(upper(network_type), 'LTE|4G') THEN 'LTE'
        WHEN regexp_matches(upper(network_type), 'UMTS|3G') THEN 'UMTS'
        WHEN regexp_matches(upper(network_type), 'GSM|2G') THEN 'GSM' ELSE 'OTHER' END AS network_type,
    CASE WHEN NOT isnan(rsrp) THEN least(greatest(rsrp, -140), -60) END AS rsrp,
    CASE WHEN NOT isnan(sinr) THEN least(greatest(sinr, -20), 40) END AS sinr,
    latitude, longitude, event_time, ingestion_timestamp AS ingested_at, ingest_batch_id, message_id, event_time_raw,
    regexp_full_match(sent.phone_number, '[[:space:]]*9[0-9]{8}[[:space:]]*') IS NOT true AS bad_phone,
    event_time IS NULL AS bad_time,
    (isnan(latitude) OR isnan(longitude)) IS NOT false AS no_position,
    isnan(sent.rsrp) IS NOT false AS no_rsrp,
    NOT (bad_phone OR bad_time OR no_position OR no_rsrp) AS accepted
FROM (
    FROM network_events_raw
    UNION ALL BY NAME
    SELECT * RENAME (event_time AS event_time_raw) FROM decode_topic_messages WHERE event_id IS NOT NULL
) AS sent LEFT JOIN event_instants USING (event_time_raw)
