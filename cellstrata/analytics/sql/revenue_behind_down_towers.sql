SELECT snapshot_row_id, snapshot_day, cell, sum(logs)::BIGINT AS log_count, count(silver_row_id) AS customers,
    count(*) FILTER (churn) AS churners, sum(day_charge + eve_charge + night_charge + intl_charge) AS revenue_eur
FROM (
    SELECT silver_row_id AS snapshot_row_id, snapshot_day, cell, phone_number, count(log_row_id) AS logs
    FROM tower_snapshots
    LEFT JOIN (SELECT *, log_day AS snapshot_day FROM nearest_tower) USING (mcc, net, area, cell, unit, snapshot_day)
    WHERE located AND NOT status AND snapshot_day IS NOT NULL
    GROUP BY ALL
) LEFT JOIN silver_cdr_customers USING (phone_number)
GROUP BY ALL
