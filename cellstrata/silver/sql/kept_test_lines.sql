-- The test calls that reach silver, before clipping.
SELECT * FROM sound_lines
WHERE dataset = 'call_tests' AND parsed_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parsed_time, texts['phone_number'] ORDER BY line_id DESC) = 1
