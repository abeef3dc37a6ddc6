SELECT gold_row_id, data_hora, zona, id_antena_conectada, telefones_sucesso + telefones_falha AS tested_phones,
    100 * telefones_falha / nullif(tested_phones, 0) AS drop_rate_pct
FROM gold_network_quality_daily
