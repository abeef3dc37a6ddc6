SELECT mart, rule_name, if(rule_name = 'rsrp_range', 'warning', 'error') AS severity, checked_rows, violations,
    violations = 0 AS passed
FROM (
    SELECT * FROM (
        SELECT 'network_quality_daily' AS mart, count(*) AS checked_rows,
            count(*) - count(DISTINCT (id_antena_conectada, data_hora)) AS unique_key,
            count(*) FILTER (potencia_rsrp NOT BETWEEN -140 AND -44) AS rsrp_range,
            count(*) - count(torre_latitude + torre_longitude) AS coordinates_present,
            count(*) FILTER (gold_row_id IS NULL OR data_hora IS NULL OR id_antena_conectada IS NULL)
                AS required_columns
        FROM gold_network_quality_daily
    ) UNPIVOT (violations FOR rule_name IN (unique_key, rsrp_range, coordinates_present, required_columns))
    UNION ALL
    SELECT * FROM (
        SELECT 'churn_risk_daily' AS mart, count(*) AS checked_rows,
            count(*) - count(DISTINCT (telefone, data_referencia)) AS unique_key,
            count(*) FILTER (qualidade_audio_mos NOT BETWEEN 1 AND 5) AS mos_range,
            count(*) FILTER (gold_row_id IS NULL OR telefone IS NULL OR data_referencia IS NULL
                OR afetado_tempestade IS NULL) AS required_columns
        FROM gold_churn_risk_daily
    ) UNPIVOT (violations FOR rule_name IN (unique_key, mos_range, required_columns))
)
