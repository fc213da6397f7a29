-- uses: clean_hospitals
SELECT snapshot_date, facility_id, zip_code, reason, emergency_flag, birthing_friendly_flag, ownership_group,
       hospital_type_normalized, record_hash
FROM clean_hospitals
UNION ALL BY NAME
SELECT snapshot_date, facility_id, zip_code, reason FROM judged_hospitals WHERE reason IS NOT NULL
