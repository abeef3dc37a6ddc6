SELECT telefone AS phone_number, data_referencia AS activity_day, avg(daily_mos) AS avg_mos_7d,
    count(daily_mos)::INTEGER AS days_with_mos
FROM gold_churn_risk_daily LEFT JOIN (
    SELECT phone_number AS tested, date_of_test::DATE AS test_day, avg(mos) AS daily_mos
    FROM silver_call_tests GROUP BY ALL
) ON tested = telefone AND test_day BETWEEN data_referencia - 6 AND data_referencia
WHERE telefone IS NOT NULL
GROUP BY ALL
