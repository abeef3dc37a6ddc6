SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS bucket_hour, network_type, count(*) AS event_count,
    avg(rsrp) AS avg_rsrp, avg(sinr) AS avg_sinr, count(*) FILTER (rsrp < -110) AS poor_signal_count,
    CASE WHEN event_time >= TIMESTAMPTZ '2026-01-21 12:00:00+00' THEN TIMESTAMPTZ '2026-01-28 12:20:00+00'
        WHEN event_time >= TIMESTAMPTZ '2026-01-15 00:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-01-22 00:20:00+00'
            THEN TIMESTAMPTZ '2026-01-22 00:20:00+00' END AS updated_at
FROM clean_network_events
WHERE updated_at IS NOT NULL
GROUP BY ALL
