SELECT sent.event_id, sent_at, count(received_at) AS arrivals, min(received_at) AS first_received_at,
    count(received_at) = 0 AS lost
FROM (
    SELECT DISTINCT regexp_extract(log_text, 'event_id=([^ ]*)', 1) AS event_id, logged_at AS sent_at FROM sending_lines
) AS sent LEFT JOIN (
    SELECT event_id, received_at FROM decode_topic_messages JOIN network_events USING (message_id)
) AS arrived ON arrived.event_id = sent.event_id
    AND received_at BETWEEN sent_at - INTERVAL 1 MINUTE AND sent_at + INTERVAL 1 HOUR
WHERE sent.event_id != ''
GROUP BY ALL
