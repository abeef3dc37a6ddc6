SELECT event_time_raw, event_time, count(*) AS row_count
FROM network_events_raw JOIN event_instants USING (event_time_raw)
GROUP BY ALL
