-- By brute force: all links between masts, and everything that each mast can reach over them.
WITH RECURSIVE down AS (
    SELECT silver_row_id, snapshot_day, lat, lon, min(silver_row_id) OVER (PARTITION BY snapshot_day, lat, lon) AS mast
    FROM tower_snapshots WHERE located AND NOT status AND snapshot_day IS NOT NULL
), links AS (
    SELECT DISTINCT a.mast AS here, b.mast AS there
    FROM down AS a JOIN down AS b USING (snapshot_day)
    WHERE 6371000 * acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
        + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon) - radians(a.lon))))) <= 1000
), reachable AS (
    SELECT here AS mast, there FROM links
    UNION
    SELECT mast, links.there FROM reachable JOIN links ON links.here = reachable.there
)
SELECT silver_row_id AS snapshot_row_id, snapshot_day, area_id, count(*) OVER (PARTITION BY area_id) AS area_towers
FROM down JOIN (SELECT mast, min(there) AS area_id FROM reachable GROUP BY mast) USING (mast)
