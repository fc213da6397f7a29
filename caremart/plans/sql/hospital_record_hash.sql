-- uses: clean_hospitals
SELECT snapshot_date, facility_id, emergency_flag, birthing_friendly_flag, hospital_overall_rating, record_hash
FROM clean_hospitals
