SELECT campaign_day AS folder_day, line_id, nullif(phone_number, '') AS phone_number,
    nullif(custserv_calls, '') AS custserv_calls, nullif(churn, '') AS churn
FROM cdr_customers JOIN campaign_days ON true
WHERE file_day = (SELECT max(file_day) FROM cdr_customers)
