SELECT line_id, campaign_day AS snapshot_date, radio, mcc, net, area, cell, unit, lon, lat,
    if(EXISTS (
        FROM cell_outages
        WHERE cell_key = mcc || '-' || net || '-' || area || '-' || cell || '-' || unit
            AND down_from <= campaign_day AND (repaired_on IS NULL OR repaired_on > campaign_day)
    ), 'DOWN', 'ACTIVE') AS status
FROM cell_register_country_extract JOIN campaign_days ON true
WHERE lat BETWEEN 39.5e0 AND 39.9e0 AND lon BETWEEN -9.0e0 AND -8.6e0
