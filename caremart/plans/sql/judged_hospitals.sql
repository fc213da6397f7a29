-- Every register row with its flags and its reason for quarantine.
SELECT feed.*, emergency.standardized_flag AS emergency_flag, birthing.standardized_flag AS birthing_friendly_flag,
       CASE WHEN zip_code IS NULL THEN 'zip code is null'
            WHEN length(trim(zip_code, ' ')) <> 5 THEN 'zip code must be exactly 5 characters'
            WHEN NOT regexp_full_match(zip_code, '[0-9]{5}') THEN 'zip code must contain only digits'
            WHEN coalesce(emergency_flag, -1) NOT IN (0, 1)
                THEN 'invalid emergency flag value found, unmapped source value'
            WHEN coalesce(birthing_friendly_flag, -1) NOT IN (0, 1) AND birthing_friendly_designation IS NOT NULL
                THEN 'invalid birthing friendly designation, unmapped source value'
       END AS reason
FROM hospital_feed AS feed
LEFT JOIN emergency_map AS emergency ON emergency.source_value = emergency_services
LEFT JOIN birthing_map AS birthing ON birthing.source_value = birthing_friendly_designation
