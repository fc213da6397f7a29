SELECT snapshot_date, fips_code, state_code, county_name, attribute, value, min(insert_timestamp) AS first_landed
FROM county_dock
GROUP BY ALL
