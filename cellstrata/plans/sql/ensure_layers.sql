SELECT layer, table_name, table_name != 'cdr_customers' AS created_first, false AS created_second,
    if(created_first, 0, row_count) AS row_count
FROM (
    FROM batch_medallion_run
    UNION ALL VALUES ('bronze', 'network_events_raw', 0), ('bronze', 'streaming_checkpoints', 0),
        ('silver', 'network_events_clean', 0), ('gold', 'network_events_hourly', 0)
)
