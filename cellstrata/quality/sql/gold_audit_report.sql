SELECT *
FROM (
    SELECT count(*) AS network_rows, count(DISTINCT data_hora) AS day_count,
        count(DISTINCT id_antena_conectada) AS antenna_count,
        count(*) - count(torre_latitude + torre_longitude) AS null_coordinates,
        count(*) FILTER (NOT estado_antena) AS down_rows,
        network_rows * 100 >= day_count * antenna_count * 99 AS matrix_ok,
        null_coordinates = 0 AS coordinates_ok, down_rows > 0 AS storm_seen
    FROM gold_network_quality_daily
) POSITIONAL JOIN (
    SELECT count(*) AS churn_rows, count(*) - count(telefone) AS null_phones,
        count(*) - count(data_referencia) AS null_days, count(*) FILTER (desistencia) AS churner_rows,
        sum(receita_em_risco) AS revenue_at_risk, null_phones + null_days = 0 AS keys_ok
    FROM gold_churn_risk_daily
)
