WITH runs(run_no, run_at, window_start) AS (
    VALUES (1, TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-01-25 00:00:00+00'),
        (2, TIMESTAMPTZ '2026-02-05 00:20:00+00', TIMESTAMPTZ '2026-01-29 00:00:00+00')
), buckets AS (
    SELECT DISTINCT run_no, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS bucket_hour, network_type
    FROM events_of_two_runs JOIN runs ON accepted AND ingested_at <= run_at AND event_time >= window_start
), changes AS (
    SELECT run_no, 'bronze' AS stage, 1 AS change FROM events_of_two_runs JOIN runs ON ingested_at = run_at
    UNION ALL SELECT run_no, 'silver', 1 FROM events_of_two_runs JOIN runs ON ingested_at = run_at AND accepted
    UNION ALL SELECT run_no, 'gold', 1 FROM buckets
    UNION ALL SELECT runs.run_no, 'gold', -1 FROM buckets JOIN runs
        ON runs.run_no = buckets.run_no + 1 AND bucket_hour >= window_start
    UNION ALL SELECT run_no, unnest(['bronze', 'silver', 'gold']), 0 FROM runs
)
SELECT runs.run_no, stage, run_at,
    coalesce(sum(change) FILTER (changes.run_no < runs.run_no), 0)::BIGINT AS rows_before,
    count(*) FILTER (changes.run_no = runs.run_no AND change < 0) AS rows_deleted,
    count(*) FILTER (changes.run_no = runs.run_no AND change > 0) AS rows_inserted,
    sum(change)::BIGINT AS rows_after
FROM runs JOIN changes ON changes.run_no <= runs.run_no
GROUP BY ALL
