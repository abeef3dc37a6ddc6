SELECT silver_row_id AS tower_row_id, mcc, net, area, cell, unit, lat, lon, snapshot_date, status, technology
FROM tower_snapshots
WHERE located
QUALIFY row_number() OVER (
    PARTITION BY mcc, net, area, cell, unit ORDER BY coalesce(snapshot_day, DATE '1900-01-01') DESC, silver_row_id) = 1
