SELECT gold_row_id, data_hora, zona, id_antena_conectada, potencia_rsrp, estado_antena, telefones_falha
FROM gold_network_quality_daily
WHERE NOT estado_antena
