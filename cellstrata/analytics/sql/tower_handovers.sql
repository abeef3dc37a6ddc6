SELECT log_day, tower_row_id AS from_tower_row_id, to_tower_row_id, count(*) AS handover_count,
    count(DISTINCT phone_number) AS phone_count, avg(distance_m) AS mean_leaving_distance_m,
    avg(rsrp) AS mean_leaving_rsrp
FROM (
    SELECT *, lead(tower_row_id) OVER (PARTITION BY phone_number, log_day ORDER BY log_row_id) AS to_tower_row_id
    FROM nearest_tower WHERE phone_number IS NOT NULL
) JOIN (SELECT silver_row_id AS log_row_id, rsrp FROM silver_network_logs) USING (log_row_id)
WHERE to_tower_row_id != tower_row_id
GROUP BY ALL
