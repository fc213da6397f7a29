-- uses: scrub_counties_lenient
SELECT snapshot_date, fips_code, state_code, county_name, record_hash
FROM scrub_counties_lenient
WHERE reason IS NULL
