-- The silver towers with their day, if it is a valid date, and their radio class.
SELECT *,
    CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(snapshot_date AS DATE) END AS snapshot_day,
    CASE WHEN radio_ohe_lte THEN 'LTE' WHEN radio_ohe_gsm THEN 'GSM' WHEN radio_ohe_umts THEN 'UMTS'
        WHEN radio_ohe_nr THEN 'NR' WHEN radio_ohe_cdma THEN 'CDMA' ELSE 'OTHER' END AS technology,
    lat IS NOT NULL AND lon IS NOT NULL AS located
FROM silver_towers
