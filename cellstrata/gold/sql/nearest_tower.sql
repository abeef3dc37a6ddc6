-- By brute force: every log is measured against every tower.
SELECT log_row_id, log_day, phone_number, tower_row_id, mcc, net, area, cell, unit, best.distance_m
FROM (
    SELECT silver_row_id AS log_row_id, timestamp_log::DATE AS log_day, phone_number,
        min({
            distance_m: 6371000 * acos(greatest(-1, least(1, sin(radians(latitude)) * sin(radians(lat))
                + cos(radians(latitude)) * cos(radians(lat)) * cos(radians(lon) - radians(longitude))))),
            id: tower_row_id
        }) AS best
    FROM silver_network_logs JOIN latest_tower_snapshot ON true
    GROUP BY ALL
) JOIN latest_tower_snapshot ON tower_row_id = best.id
