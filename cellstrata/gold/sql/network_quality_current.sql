SELECT id_antena_conectada, gold_row_id, data_hora, zona, torre_latitude, torre_longitude, estado_antena,
    tecnologia_rede, potencia_rsrp, ruido_sinr, telefones_falha
FROM gold_network_quality_daily
WHERE data_hora IS NOT NULL AND id_antena_conectada IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_antena_conectada ORDER BY data_hora DESC, gold_row_id) = 1
