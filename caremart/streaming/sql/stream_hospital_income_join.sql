SELECT hospital.snapshot_date, facility_id, hospital.insert_timestamp AS hospital_landed, fips_code,
       value AS income_text, county.insert_timestamp AS income_landed
FROM hospital_feed AS hospital
JOIN county_dock AS county
    ON county.snapshot_date = hospital.snapshot_date
    AND lower(county.state_code) = lower(hospital.state_code) AND lower(county_name) = lower(county_parish)
WHERE attribute = 'Median_HH_Inc_ACS'
  AND income_landed BETWEEN hospital_landed - INTERVAL 336 HOURS AND hospital_landed + INTERVAL 336 HOURS
