-- uses: judged_hospitals
SELECT snapshot_date, facility_id, zip AS zip_code, reason AS old_reason,
       CASE WHEN NOT coalesce(regexp_full_match(zip, '[0-9]{5}'), false) THEN reason
            WHEN coalesce(emergency, -1) NOT IN (0, 1)
                THEN 'invalid emergency flag value found, unmapped source value'
            WHEN coalesce(birthing, -1) NOT IN (0, 1) AND birthing_friendly_designation IS NOT NULL
                THEN 'invalid birthing friendly designation, unmapped source value'
       END AS new_reason,
       if(new_reason IS NULL, sha256(concat_ws('|', facility_id, emergency, birthing, hospital_overall_rating)),
          NULL) AS record_hash
FROM (
    SELECT *,
           if(regexp_full_match(zip_code, '[0-9]{5,}'), zip_code[:5], zip_code) AS zip,
           MAP {'yes': 1, 'YES': 1, 'no': 0, 'NO': 0} AS casual,
           coalesce(casual[emergency_services], emergency_flag) AS emergency,
           coalesce(casual[birthing_friendly_designation], birthing_friendly_flag) AS birthing
    FROM judged_hospitals
    WHERE reason IS NOT NULL
)
