SELECT to_timestamp(floor(epoch(logged_at) / 60) * 60) AS minute_start, count(*) AS published,
    count(*) / 60 AS per_second
FROM sending_lines
GROUP BY ALL
