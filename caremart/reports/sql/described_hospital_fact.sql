-- The hospital fact with all columns of each row's county version.
-- uses: hospital_access_fact, county_versions
SELECT * FROM hospital_access_fact JOIN county_versions USING (fips_code, county_start_date)
