SELECT logged_at, module_name,
    texts[list_position(keys, 'function')] AS function_name,
    texts[list_position(keys, 'target_table')] AS target_table,
    texts[list_position(keys, 'operation')] AS operation,
    texts[list_position(keys, 'ingest_batch_id')] AS ingest_batch_id,
    counts[list_position(keys, 'new_rows')] AS new_rows,
    coalesce(counts[list_position(keys, 'rows_inserted')], counts[list_position(keys, 'rows_affected')]) AS rows_written
FROM (
    SELECT *, [field FOR field IN string_split(log_text, ' ') IF contains(field, '=')] AS fields,
        [split_part(field, '=', 1) FOR field IN fields] AS keys,
        [substr(field, strpos(field, '=') + 1) FOR field IN fields] AS texts,
        [try_cast(regexp_extract(text, '^\d{1,18}$') AS BIGINT) FOR text IN texts] AS counts
    FROM job_logs
    WHERE contains(log_text, 'table_insert') AND contains(log_text, 'phase=complete')
)
