SELECT 'silver' AS layer, 'cdr_customers' AS table_name, count(*) AS row_count FROM silver_cdr_customers
UNION ALL SELECT 'silver', 'network_logs', count(*) FROM silver_network_logs
UNION ALL SELECT 'silver', 'call_tests', count(*) FROM silver_call_tests
UNION ALL SELECT 'silver', 'towers', count(*) FROM silver_towers
UNION ALL SELECT 'gold', 'network_quality_daily', count(*) FROM gold_network_quality_daily
UNION ALL SELECT 'gold', 'churn_risk_daily', count(*) FROM gold_churn_risk_daily
UNION ALL
SELECT 'silver', replace(dataset, '_customers', '') || unnest(['_quarantine_raw', '_quarantine_audit']), quarantined
FROM silver_row_reconciliation
