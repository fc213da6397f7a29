-- uses: clean_counties
SELECT snapshot_date, fips_code, state_code, county_name, record_hash FROM clean_counties
