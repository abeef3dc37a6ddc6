-- By brute force: every stranded log is measured against every tower that worked on its day.
WITH stranded AS (
    SELECT log_row_id, log_day, tower_row_id, distance_m, latitude, longitude
    FROM nearest_tower
    SEMI JOIN (SELECT *, snapshot_day AS log_day FROM tower_snapshots WHERE NOT status)
        USING (mcc, net, area, cell, unit, log_day)
    JOIN silver_network_logs ON silver_row_id = log_row_id
)
SELECT log_row_id, log_day, tower_row_id AS down_tower_row_id, distance_m AS down_distance_m,
    silver_row_id AS active_row_id,
    CASE WHEN located THEN 6371000 * acos(greatest(-1, least(1, sin(radians(latitude)) * sin(radians(lat))
        + cos(radians(latitude)) * cos(radians(lat)) * cos(radians(lon) - radians(longitude))))) END
            AS active_distance_m
FROM stranded LEFT JOIN (FROM tower_snapshots WHERE status AND located) ON snapshot_day = log_day
QUALIFY row_number() OVER (PARTITION BY log_row_id ORDER BY active_distance_m, silver_row_id) = 1
