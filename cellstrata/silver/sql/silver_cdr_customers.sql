SELECT row_number() OVER (ORDER BY texts['phone_number'] NULLS LAST) AS silver_row_id,
    texts['phone_number'] AS phone_number,
    try_cast(trunc(numbers['account_length']) AS INTEGER) AS account_length,
    try_cast(trunc(numbers['vmail_message']) AS INTEGER) AS vmail_message,
    numbers['day_mins'] AS day_mins,
    try_cast(trunc(numbers['day_calls']) AS INTEGER) AS day_calls,
    numbers['day_charge'] AS day_charge,
    numbers['eve_mins'] AS eve_mins,
    try_cast(trunc(numbers['eve_calls']) AS INTEGER) AS eve_calls,
    numbers['eve_charge'] AS eve_charge,
    numbers['night_mins'] AS night_mins,
    try_cast(trunc(numbers['night_calls']) AS INTEGER) AS night_calls,
    numbers['night_charge'] AS night_charge,
    numbers['intl_mins'] AS intl_mins,
    try_cast(trunc(numbers['intl_calls']) AS INTEGER) AS intl_calls,
    numbers['intl_charge'] AS intl_charge,
    try_cast(trunc(numbers['custserv_calls']) AS INTEGER) AS custserv_calls,
    flag AS churn
FROM (
    SELECT * FROM sound_lines
    WHERE dataset = 'cdr_customers'
    QUALIFY row_number() OVER (PARTITION BY texts['phone_number'] ORDER BY line_id DESC) = 1
)
