SELECT DATE '2026-01-20' + range::INTEGER AS campaign_day, range::INTEGER AS day_offset FROM range(16)
