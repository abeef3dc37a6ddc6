WITH snapshots AS (
    SELECT texts['phone_number'] AS phone_number, file_day, flag AS churn,
        numbers['day_charge'] + numbers['eve_charge'] + numbers['night_charge'] + numbers['intl_charge'] AS charge
    FROM sound_lines
    WHERE dataset = 'cdr_customers' AND phone_number IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY phone_number, file_day)
), days AS (
    SELECT file_day, affected, count(*) AS at_risk, count(*) FILTER (churn) AS cancellations,
        sum(charge) FILTER (churn) AS lost_charge_eur
    FROM snapshots AS today JOIN affected_customers_update USING (phone_number)
    WHERE NOT (
        SELECT bool_or(churn) FROM snapshots WHERE phone_number = today.phone_number AND file_day < today.file_day)
    GROUP BY ALL
)
SELECT *, product(1 - cancellations / at_risk) OVER (PARTITION BY affected ORDER BY file_day) AS retained_share
FROM days
