-- The radio logs that reach silver, before clipping.
SELECT * FROM sound_lines
WHERE dataset = 'network_logs'
    AND parsed_time IS NOT NULL AND numbers['latitude'] IS NOT NULL AND numbers['longitude'] IS NOT NULL
