SELECT data_referencia,
    (row_number() OVER (
        PARTITION BY data_referencia ORDER BY round(receita_em_risco::DECIMAL(38, 8), 2) DESC, total_drops DESC,
        telefone
    ))::INTEGER AS priority,
    telefone, receita_em_risco, total_drops, qualidade_audio_mos, total_chamadas_suporte
FROM gold_churn_risk_daily
WHERE afetado_tempestade AND NOT desistencia AND receita_em_risco IS NOT NULL
QUALIFY priority <= 100
