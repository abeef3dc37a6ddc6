SELECT *, down_sites / nullif(max(down_sites) FILTER (snapshot_day = DATE '2026-01-28') OVER (), 0) AS fraction_down
FROM (
    SELECT snapshot_day, count(*) AS tower_count, count(*) FILTER (NOT status) AS down_towers,
        count(DISTINCT (lat, lon)) FILTER (located AND NOT status) AS down_sites
    FROM tower_snapshots
    WHERE snapshot_day IS NOT NULL
    GROUP BY ALL
)
