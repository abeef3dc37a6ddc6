WITH phases AS (
    SELECT zona, tecnologia_rede,
        CASE WHEN data_hora <= DATE '2026-01-27' THEN 'before' WHEN data_hora <= DATE '2026-01-30' THEN 'during'
            ELSE 'after' END AS phase,
        count(*) AS tower_days, count(*) FILTER (NOT estado_antena) AS down_days, avg(potencia_rsrp) AS mean_rsrp,
        100 * sum(telefones_falha) / nullif(sum(telefones_sucesso + telefones_falha), 0) AS drop_rate_pct
    FROM gold_network_quality_daily
    WHERE data_hora IS NOT NULL
    GROUP BY ALL
)
SELECT phases.*, mean_rsrp - calm_rsrp AS rsrp_change
FROM phases LEFT JOIN (SELECT zona, tecnologia_rede, mean_rsrp AS calm_rsrp FROM phases WHERE phase = 'before')
    USING (zona, tecnologia_rede)
