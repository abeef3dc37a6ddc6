SELECT timezone('UTC', ingested_at)::DATE AS ingest_day,
    CASE WHEN seconds < 0 THEN 'ahead' WHEN seconds <= 3600 THEN 'within_hour'
        WHEN seconds <= 72 * 3600 THEN 'within_3_days' WHEN seconds <= 168 * 3600 THEN 'within_7_days'
        ELSE 'beyond' END AS band,
    count(*) AS event_count, floor(max(seconds))::BIGINT AS max_lateness_s
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS seconds FROM clean_network_events)
GROUP BY ALL
