-- uses: clean_hospitals
SELECT snapshot_date, facility_id, facility_name AS hospital_name, address, city_town AS city,
       left(state_code, 2) AS state_code, zip_code, county_parish AS county_name,
       emergency_flag::BOOLEAN AS emergency_flag_2025,
       birthing_friendly_flag::BOOLEAN AS birthing_friendly_flag_2025,
       overall_rating AS overall_rating_2025
FROM clean_hospitals
