SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS bucket_hour, network_type, count(*) AS event_count,
    avg(rsrp) AS avg_rsrp, avg(sinr) AS avg_sinr, count(*) FILTER (rsrp < -110) AS poor_signal_count
FROM live_events
WHERE bucket_hour >= (SELECT max(event_time) FROM live_events) - INTERVAL 168 HOURS
GROUP BY ALL
