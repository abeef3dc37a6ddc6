SELECT * EXCLUDE (mcc, net, area, cell, unit) FROM network_quality_by_tower
