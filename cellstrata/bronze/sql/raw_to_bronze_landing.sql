SELECT dataset, own_day, count(*) AS line_count, sum(characters)::BIGINT AS char_count FROM line_days GROUP BY ALL
