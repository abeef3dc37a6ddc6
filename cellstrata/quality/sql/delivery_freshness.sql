SELECT dataset, own_day, count(*) AS line_count, min(delay) FILTER (at_most * 20 >= lines * 19) AS p95_delay_s,
    p95_delay_s <= 14400 AS objective_met, count(*) FILTER (delay > 3 * 86400) AS too_late_lines
FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset, own_day) AS lines,
        count(*) OVER (PARTITION BY dataset, own_day ORDER BY delay) AS at_most
    FROM (SELECT *, floor((epoch_us(ingested_at) - epoch_us(own_day + 1)) / 1e6)::BIGINT AS delay FROM line_days)
)
GROUP BY dataset, own_day
