-- The raw lines that have a day of their own, with that day and their number of characters.
SELECT dataset, line_id, ingested_at, characters,
    CASE dataset WHEN 'cdr_customers' THEN file_day WHEN 'towers'
        THEN snapshot_day ELSE parsed_time::DATE END AS own_day
FROM (
    SELECT dataset, line_id, file_day, ingested_at, coalesce(sum(length(raw_text)), 0) AS characters,
        max(try_cast(raw_text AS DATE))
            FILTER (column_name = 'snapshot_date' AND regexp_full_match(raw_text, '\d{4}-\d\d-\d\d')) AS snapshot_day
    FROM raw_cells GROUP BY ALL
)
LEFT JOIN (SELECT dataset, line_id, parsed_time FROM time_cells) USING (dataset, line_id)
WHERE own_day IS NOT NULL
