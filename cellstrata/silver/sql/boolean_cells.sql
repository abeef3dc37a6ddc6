-- The yes-or-no cells. Only an unknown spelling of churn is destroyed.
SELECT *,
    lower(regexp_replace(filled, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS word,
    CASE WHEN column_name = 'status'
            THEN coalesce(word IN ('live', 'active', 'true', '1', 'yes', 'operational', 'ok'), false)
        WHEN column_name = 'call_test_result'
            THEN coalesce(word IN ('pass', 'passed', 'ok', 'success', 'true', '1', 'yes'), false)
        WHEN word IN ('true', 't', 'yes', '1', '1.0') THEN true
        WHEN word IS NULL OR word IN ('false', 'f', 'no', '0', '0.0', 'nan', '') THEN false END AS flag,
    flag IS NULL AS destroyed
FROM raw_cells
WHERE column_name IN ('churn', 'status', 'call_test_result')
