SELECT snapshot_date, facility_id, zip_code, zip_normalized,
       reasons[1] AS reason_before, reasons[2] AS reason_after
FROM (
    SELECT *,
           if(regexp_full_match(zip_code, '[0-9]{5,}'), zip_code[:5], zip_code) AS zip_normalized,
           [CASE WHEN code IS NULL THEN 'zip code is null'
                 WHEN length(trim(code, ' ')) <> 5 THEN 'zip code must be exactly 5 characters'
                 WHEN NOT regexp_full_match(code, '[0-9]{5}') THEN 'zip code must contain only digits'
            END FOR code IN [zip_code, zip_normalized]] AS reasons
    FROM hospital_feed
)
