-- The wide county rows that pass the strict scrub, with typed measures.
-- uses: scrub_counties
SELECT snapshot_date, fips_code, state_code, county_name,
       median_household_income::DECIMAL(12, 2) AS median_household_income,
       poverty_rate::DECIMAL(6, 4) AS poverty_rate,
       poverty_rate_0_17::DECIMAL(6, 4) AS poverty_rate_0_17,
       deep_poverty_rate::DECIMAL(6, 4) AS deep_poverty_rate,
       record_hash
FROM scrub_counties
WHERE reason IS NULL
