WITH states AS (
    SELECT *, (mcc, net, area, cell, unit)::VARCHAR AS tower FROM tower_snapshots WHERE snapshot_day IS NOT NULL
), down AS (
    SELECT today.*, yesterday.status IS NOT false AS starts, tomorrow.status IS NOT false AS ends,
        tomorrow.status IS true AS up_next
    FROM states AS today
    LEFT JOIN states AS yesterday ON yesterday.tower = today.tower AND yesterday.snapshot_day = today.snapshot_day - 1
    LEFT JOIN states AS tomorrow ON tomorrow.tower = today.tower AND tomorrow.snapshot_day = today.snapshot_day + 1
    WHERE NOT today.status
)
SELECT opening.mcc, opening.net, opening.area, opening.cell, opening.unit, opening.snapshot_day AS first_day,
    min(closing.snapshot_day) AS last_day, min(closing.snapshot_day - opening.snapshot_day + 1)::INTEGER AS days_down,
    arg_min(closing.up_next, closing.snapshot_day) AS repaired
FROM down AS opening JOIN down AS closing
    ON closing.tower = opening.tower AND closing.snapshot_day >= opening.snapshot_day
WHERE opening.starts AND closing.ends
GROUP BY ALL
