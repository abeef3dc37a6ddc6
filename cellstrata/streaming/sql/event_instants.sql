-- Every event time text of the bronze table and of the topic, with the instant that it stands for.
SELECT event_time_raw,
    CASE WHEN abs(offset_minutes) <= 18 * 60 THEN timezone('UTC',
        try_cast(piece['date'] AS DATE) + try_cast(coalesce(nullif(piece['clock'], ''), '00:00') AS TIME)
        - to_minutes(offset_minutes)) END AS event_time
FROM (
    SELECT event_time_raw,
        regexp_extract(
            event_time_raw,
            '^[[:space:]]*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?[[:space:]]*$',
            ['date', 'clock', 'sign', 'hours', 'minutes']) AS piece,
        coalesce(if(piece['sign'] = '-', -1, 1)
            * (60 * try_cast(piece['hours'] AS INTEGER) + try_cast(piece['minutes'] AS INTEGER)), 0)
            AS offset_minutes
    FROM (SELECT event_time_raw FROM network_events_raw UNION SELECT event_time FROM decode_topic_messages)
)
