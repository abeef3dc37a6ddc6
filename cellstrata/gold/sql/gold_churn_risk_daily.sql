WITH days AS (
    SELECT timestamp_log::DATE AS data_referencia FROM silver_network_logs
    UNION SELECT date_of_test::DATE FROM silver_call_tests
), exposure AS (
    SELECT phone_number, timestamp_log::DATE AS data_referencia, bool_or(longitude > -8.80e0) AS in_east
    FROM silver_network_logs GROUP BY ALL
), calls AS (
    SELECT phone_number, date_of_test::DATE AS data_referencia, count(*) FILTER (NOT result) AS drops,
        round(sum(replace(mos::VARCHAR::DECIMAL(38, 16)::VARCHAR, '.', '')::HUGEINT)
            // count(mos) // 10_000_000_000_000 / 10) / 100 AS mean_mos
    FROM silver_call_tests GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY data_referencia, phone_number NULLS LAST) AS gold_row_id,
    data_referencia, phone_number AS telefone, coalesce(in_east, false) AS afetado_tempestade,
    day_charge + eve_charge + night_charge + intl_charge AS receita_em_risco,
    account_length AS tempo_subscrito, custserv_calls AS total_chamadas_suporte,
    coalesce(drops, 0) AS total_drops, mean_mos AS qualidade_audio_mos, churn AS desistencia
FROM silver_cdr_customers JOIN days ON true
LEFT JOIN exposure USING (phone_number, data_referencia)
LEFT JOIN calls USING (phone_number, data_referencia)
