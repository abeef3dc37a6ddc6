WITH landed AS (
    FROM validated_events ANTI JOIN network_events_raw USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time_raw DESC NULLS LAST, message_id DESC) = 1
)
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS bucket_hour, network_type, count(*) AS event_count,
    avg(rsrp) AS avg_rsrp, avg(sinr) AS avg_sinr, count(*) FILTER (rsrp < -110) AS poor_signal_count,
    TIMESTAMPTZ '2026-02-05 00:20:00+00' AS updated_at
FROM (FROM clean_network_events UNION ALL BY NAME FROM landed WHERE accepted)
WHERE event_time >= TIMESTAMPTZ '2026-01-29 00:00:00+00'
GROUP BY ALL
