SELECT silver_row_id, phone_number, affected, custserv_calls::BIGINT + if(affected, 3, 0) AS custserv_calls
FROM (
    SELECT *, EXISTS (
        FROM silver_network_logs AS log
        WHERE log.phone_number = billed.phone_number AND longitude > -8.80e0
            AND timestamp_log::DATE BETWEEN DATE '2026-01-28' AND DATE '2026-01-30'
    ) AS affected
    FROM silver_cdr_customers AS billed
)
