SELECT line_id, nullif(fields[1], '') AS radio,
    try_cast(whole[2] AS INTEGER) AS mcc, try_cast(whole[3] AS INTEGER) AS net, try_cast(whole[4] AS INTEGER) AS area,
    try_cast(whole[5] AS BIGINT) AS cell, try_cast(whole[6] AS BIGINT) AS unit,
    try_cast(fractional[7] AS DOUBLE) AS lon, try_cast(fractional[8] AS DOUBLE) AS lat,
    try_cast(whole[9] AS INTEGER) AS range_m, try_cast(whole[10] AS INTEGER) AS samples,
    try_cast(whole[11] AS INTEGER) AS changeable, try_cast(whole[12] AS BIGINT) AS created,
    try_cast(whole[13] AS BIGINT) AS updated, try_cast(fractional[14] AS DOUBLE) AS average_signal
FROM (
    SELECT line_id, string_split(line_text, ',') AS fields,
        [regexp_extract(field, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) FOR field IN fields] AS whole,
        [regexp_extract(field, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) FOR field IN fields]
            AS fractional
    FROM cell_register
)
WHERE len(fields) <= 14 AND mcc = 268
