SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS bucket_hour, best.tower_row_id, best.cell,
    count(*) AS event_count, avg(rsrp) AS avg_rsrp, count(*) FILTER (rsrp < -110) AS poor_signal_count
FROM (
    SELECT message_id, event_time, rsrp,
        min({
            arc: acos(greatest(-1, least(1, sin(radians(latitude)) * sin(radians(lat))
                + cos(radians(latitude)) * cos(radians(lat)) * cos(radians(lon) - radians(longitude))))),
            tower_row_id: tower_row_id,
            cell: cell
        }) AS best
    FROM live_events JOIN latest_tower_snapshot ON true
    GROUP BY ALL
)
GROUP BY ALL
