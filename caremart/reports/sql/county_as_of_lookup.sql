-- uses: delivered_hospitals, county_scd2
SELECT snapshot_date, facility_id, insert_timestamp::DATE AS landed_on, valid.fips_code,
       valid.scd2_start_date AS county_start_date, valid.median_household_income AS income_then,
       latest.median_household_income AS income_now
FROM delivered_hospitals AS hospital
LEFT JOIN county_scd2 AS valid
    ON lower(valid.county_name) = lower(county_parish) AND lower(valid.state_code) = lower(hospital.state_code)
    AND insert_timestamp::DATE BETWEEN valid.scd2_start_date AND valid.scd2_end_date
LEFT JOIN county_scd2 AS latest ON latest.fips_code = valid.fips_code AND latest.current_flag = 'Y'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, facility_id ORDER BY county_start_date, valid.fips_code) = 1
