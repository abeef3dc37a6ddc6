SELECT event_id, phone_number, device_id, network_type, rsrp, sinr, latitude, longitude, event_time, ingested_at
FROM events_of_two_runs
WHERE accepted
