-- The log and test times, read month first and day first.
SELECT *,
    coalesce(iso, month_first, day_first) + clock AS parsed_time,
    coalesce(iso, day_first, month_first) + clock AS day_first_time,
    parsed_time IS NULL AND coalesce(lower(bare) NOT IN ('', 'nan'), false) AS destroyed
FROM (
    SELECT *,
        regexp_replace(filled, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
        try_strptime(left(bare, 10), '%Y-%m-%d')::DATE AS iso,
        try_strptime(left(bare, 10), '%m/%d/%Y')::DATE AS month_first,
        try_strptime(left(bare, 10), '%d/%m/%Y')::DATE AS day_first,
        CASE WHEN regexp_full_match(
                bare, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
            THEN try_cast(coalesce(nullif(substr(bare, 12, 12), ''), '00:00') AS TIME) END AS clock
    FROM raw_cells
    WHERE column_name IN ('timestamp_log', 'date_of_test')
)
