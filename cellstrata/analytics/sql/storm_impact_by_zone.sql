WITH whereabouts AS (
    SELECT phone_number AS telefone, timestamp_log::DATE AS data_referencia,
        arg_max(if(latitude > 39.75, 'Norte', 'Sul') || if(longitude > -8.80e0, '-Leste', '-Oeste'), silver_row_id)
            AS zona
    FROM silver_network_logs GROUP BY ALL
)
SELECT dia, zona, count(estado_antena) AS antennas, count(*) FILTER (NOT estado_antena) AS antennas_down,
    count(telefone) AS customers, count(*) FILTER (desistencia) AS churners,
    coalesce(sum(total_drops), 0)::BIGINT AS total_drops,
    sum(receita_em_risco) AS revenue_at_risk_eur, avg(qualidade_audio_mos) AS mean_mos
FROM (
    SELECT data_hora::DATE AS dia, zona, estado_antena FROM gold_network_quality_daily WHERE data_hora IS NOT NULL
    UNION ALL BY NAME
    SELECT data_referencia AS dia, * FROM gold_churn_risk_daily JOIN whereabouts USING (telefone, data_referencia)
)
GROUP BY dia, zona
