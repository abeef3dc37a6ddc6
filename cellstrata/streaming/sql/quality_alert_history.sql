SELECT timezone('UTC', logged_at)::DATE AS log_day, count(*) FILTER (NOT alert) AS ok_count,
    count(*) FILTER (alert) AS alert_count, max(logged_at) FILTER (alert) AS last_alert_at,
    if(last_alert_at = max(logged_at), 'ALERTA', 'OK') AS last_verdict
FROM (SELECT *, contains(log_text, 'Streaming QA: ALERTA') AS alert FROM job_logs)
WHERE module_name = 'stream_quality' AND (alert OR contains(log_text, 'Streaming QA: OK'))
GROUP BY log_day
