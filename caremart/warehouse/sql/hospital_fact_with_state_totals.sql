-- What a refresh from files returns, given the files' records as the two landed feeds.
-- uses: hospital_access_fact, county_versions, hospital_scd3, state_ownership_fact
SELECT snapshot_date, facility_id, hospital_name, fips_code, poverty_band, income_band, hospital_type,
       risk_access_index, high_risk_area, availability_score, quality_score, state_hospital_count
FROM hospital_access_fact
JOIN county_versions USING (fips_code, county_start_date)
JOIN (SELECT snapshot_date, state_code, sum(hospital_count)::BIGINT AS state_hospital_count
      FROM state_ownership_fact GROUP BY ALL) USING (snapshot_date, state_code)
JOIN hospital_scd3 USING (facility_id)
