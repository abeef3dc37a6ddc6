-- Every cell of the four datasets. "filled" is its text unless that stands for a missing value.
SELECT dataset, line_id, file_day, ingested_at, column_name, raw_text,
    CASE WHEN raw_text NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN raw_text END AS filled
FROM (
    SELECT 'network_logs' AS dataset, * FROM network_logs
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, file_day, ingested_at))))
    UNION ALL
    SELECT 'cdr_customers', * FROM cdr_customers
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, file_day, ingested_at))))
    UNION ALL
    SELECT 'call_tests', * FROM call_tests
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, file_day, ingested_at))))
    UNION ALL
    SELECT 'towers', * FROM towers
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, file_day, ingested_at))))
)
