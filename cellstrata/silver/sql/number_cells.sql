-- The numeric cells, each a number, absent or destroyed.
SELECT *,
    CASE WHEN filled IS NULL OR filled IN ('-', ' ') THEN 'absent'
        WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)') AND isfinite(try_cast(digits AS DOUBLE)) THEN 'number'
        ELSE 'destroyed' END AS outcome,
    CASE WHEN outcome = 'number' THEN try_cast(digits AS DOUBLE) END AS number_value,
    outcome = 'destroyed' AS destroyed
FROM (
    SELECT *,
        CASE WHEN column_name = 'velocity_kmh' THEN regexp_replace(replace(raw_text, ',', '.'), '[^0-9.-]', '', 'g')
            ELSE regexp_replace(replace(raw_text, ',', '.'), '[A-Za-z[:space:]]', '', 'g') END AS digits
    FROM raw_cells SEMI JOIN checked_columns USING (dataset, column_name)
    WHERE column_name NOT IN ('churn', 'date_of_test')
)
