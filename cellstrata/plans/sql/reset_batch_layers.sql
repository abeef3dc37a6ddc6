SELECT stage, layer, table_name, stage = 'loaded' OR stage = 'gold_reset' AND layer = 'silver' AS present,
    CASE WHEN present THEN row_count END AS row_count
FROM (SELECT unnest(['loaded', 'gold_reset', 'silver_reset']) AS stage, * FROM batch_medallion_run)
