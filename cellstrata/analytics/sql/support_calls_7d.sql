WITH totals AS (
    SELECT texts['phone_number'] AS phone_number, file_day,
        try_cast(trunc(numbers['custserv_calls']) AS INTEGER) AS custserv_calls
    FROM sound_lines
    WHERE dataset = 'cdr_customers' AND phone_number IS NOT NULL AND custserv_calls IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phone_number, file_day ORDER BY line_id DESC) = 1
), rises AS (
    SELECT *, greatest(custserv_calls::BIGINT - lag(custserv_calls)
        OVER (PARTITION BY phone_number ORDER BY file_day), 0)
        AS new_calls
    FROM totals
)
SELECT *, (sum(new_calls) OVER (PARTITION BY phone_number ORDER BY file_day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
    AS custserv_calls_7d
FROM rises
