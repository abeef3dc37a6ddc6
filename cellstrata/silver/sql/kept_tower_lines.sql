-- The tower lines that reach silver, before clipping.
SELECT *,
    try_cast(trunc(numbers['mcc']) AS INTEGER) AS mcc,
    try_cast(trunc(numbers['net']) AS INTEGER) AS net,
    try_cast(trunc(numbers['area']) AS INTEGER) AS area,
    try_cast(trunc(numbers['cell']) AS INTEGER) AS cell,
    try_cast(trunc(numbers['unit']) AS BIGINT) AS unit
FROM sound_lines
WHERE dataset = 'towers'
QUALIFY row_number() OVER (PARTITION BY mcc, net, area, cell, unit, texts['snapshot_date'] ORDER BY line_id DESC) = 1
