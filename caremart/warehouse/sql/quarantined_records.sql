-- The rows of both infirmaries, less their JSON payload.
-- uses: judged_hospitals, scrub_counties
SELECT 'hospital' AS dataset, snapshot_date, facility_id AS record_key, facility_name AS record_name, reason
FROM judged_hospitals WHERE reason IS NOT NULL
UNION ALL
SELECT 'county', snapshot_date, fips_code, county_name, reason FROM scrub_counties WHERE reason IS NOT NULL
