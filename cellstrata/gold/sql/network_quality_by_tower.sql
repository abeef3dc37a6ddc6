-- The network quality mart as it is stored, with the whole key of each tower.
WITH conditions AS (
    SELECT mcc, net, area, cell, unit, log_day AS snapshot_day,
        round(avg(distance_m), 2) AS distancia_antena_m,
        round(sum(replace(rsrp::VARCHAR::DECIMAL(38, 16)::VARCHAR, '.', '')::HUGEINT)
            // count(rsrp) // 10_000_000_000_000 / 10) / 100 AS potencia_rsrp,
        round(sum(replace(rsrq::VARCHAR::DECIMAL(38, 16)::VARCHAR, '.', '')::HUGEINT)
            // count(rsrq) // 10_000_000_000_000 / 10) / 100 AS qualidade_rsrq,
        round(sum(replace(sinr::VARCHAR::DECIMAL(38, 16)::VARCHAR, '.', '')::HUGEINT)
            // count(sinr) // 10_000_000_000_000 / 10) / 100 AS ruido_sinr,
        round(sum(replace(downlink_mbps::VARCHAR::DECIMAL(38, 16)::VARCHAR, '.', '')::HUGEINT)
                FILTER (downlink_mbps BETWEEN 0 AND 5000)
            // count(downlink_mbps)
                FILTER (downlink_mbps BETWEEN 0 AND 5000) // 10_000_000_000_000 / 10) / 100
            AS velocidade_downlink,
        count(DISTINCT served.phone_number) FILTER (last_result) AS succeeded,
        count(DISTINCT served.phone_number) FILTER (NOT last_result) AS failed,
        count(DISTINCT served.phone_number) FILTER (last_result IS NULL) AS untested
    FROM nearest_tower AS served
    JOIN silver_network_logs ON silver_row_id = log_row_id
    LEFT JOIN last_test_per_phone_day AS tested ON tested.phone_number = served.phone_number AND test_day = log_day
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY snapshot_day NULLS LAST, silver_row_id) AS gold_row_id,
    snapshot_day::TIMESTAMP AS data_hora,
    if(lat > 39.75, 'Norte', 'Sul') || if(lon > -8.80e0, '-Leste', '-Oeste') AS zona,
    lat AS latitude_ocorrencia, lon AS longitude_ocorrencia, lat AS torre_latitude, lon AS torre_longitude,
    cell::BIGINT AS id_antena_conectada, status AS estado_antena, distancia_antena_m, technology AS tecnologia_rede,
    potencia_rsrp, qualidade_rsrq, ruido_sinr, velocidade_downlink,
    coalesce(succeeded, 0) AS telefones_sucesso, coalesce(failed, 0) AS telefones_falha,
    coalesce(untested, 0) AS telefones_sem_teste,
    mcc, net, area, cell, unit
FROM tower_snapshots LEFT JOIN conditions USING (mcc, net, area, cell, unit, snapshot_day)
WHERE located AND EXISTS (FROM silver_network_logs)
