WITH steps AS (
    SELECT snapshot_day AS later, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS earlier
    FROM tower_snapshots WHERE snapshot_day IS NOT NULL GROUP BY snapshot_day
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT later, mcc, net, area, cell, unit,
        any_value(status) FILTER (snapshot_day = earlier) AS was_up,
        any_value(status) FILTER (snapshot_day = later) AS is_up
    FROM tower_snapshots JOIN steps ON snapshot_day IN (earlier, later)
    GROUP BY ALL
)
SELECT later AS snapshot_day, mcc, net, area, cell, unit,
    CASE WHEN was_up IS NULL THEN 'added' WHEN is_up IS NULL THEN 'removed'
        WHEN is_up THEN 'repaired' ELSE 'went_down' END AS change_kind
FROM compared
WHERE was_up IS DISTINCT FROM is_up
