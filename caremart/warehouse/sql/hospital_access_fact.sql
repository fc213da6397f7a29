-- uses: hospital_quality, risk_of_measures
SELECT delivered.snapshot_date, delivered.facility_id, fips_code, county_start_date,
       hospital_type_normalized AS hospital_type, risk_access_index, high_risk_area,
       if(emergency_flag_2025, 1, 0.5)::DECIMAL(6, 4) AS availability_score, quality_score
FROM delivered_hospitals AS delivered
JOIN hospital_quality AS hospital
    ON hospital.facility_id = delivered.facility_id AND since <= snapshot_date AND snapshot_date < until
JOIN county_names
    ON county_names.snapshot_date = delivered.snapshot_date
    AND state = lower(hospital.state_code) AND county = lower(hospital.county_name)
JOIN risk_of_measures USING (median_household_income, poverty_rate, deep_poverty_rate)
WHERE hospital_type_normalized IS NOT NULL
