SELECT sha256('example-salt' || telefone) AS phone_hash, * EXCLUDE (gold_row_id, telefone) FROM gold_churn_risk_daily
