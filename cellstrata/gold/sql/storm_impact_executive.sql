-- The published definition, which pairs every tower row with every customer row of its day.
SELECT data_hora::DATE AS dia, zona,
    count(DISTINCT id_antena_conectada) FILTER (NOT estado_antena) AS antenas_down,
    avg(potencia_rsrp) AS rsrp_medio_dbm, avg(ruido_sinr) AS sinr_medio_db,
    sum(telefones_falha)::BIGINT AS total_telefones_falha,
    avg(qualidade_audio_mos) AS mos_medio, sum(receita_em_risco) AS receita_em_risco_eur,
    count(*) FILTER (desistencia) AS churns_dia, count(*) FILTER (afetado_tempestade) AS clientes_zona_afetada
FROM gold_network_quality_daily LEFT JOIN gold_churn_risk_daily ON data_referencia = data_hora::DATE
GROUP BY ALL
