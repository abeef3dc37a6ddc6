SELECT * FROM job_logs
WHERE module_name = 'producer_network_events' AND contains(log_text, 'event_sent') AND contains(log_text, 'dup=False')
