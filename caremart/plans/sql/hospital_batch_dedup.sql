-- uses: delivered_hospitals
SELECT snapshot_date, facility_id, facility_name, address, state_code, county_parish, emergency_flag,
       birthing_friendly_flag, overall_rating, ownership_group, hospital_type_normalized, record_hash,
       insert_timestamp, copies
FROM delivered_hospitals
