-- What each lowercased state and county name stands for in each delivery.
-- uses: deliveries, county_scd2
SELECT snapshot_date, lower(state_code) AS state, lower(county_name) AS county,
       first(fips_code ORDER BY scd2_start_date, fips_code) AS fips_code,
       min(scd2_start_date) AS county_start_date,
       min(median_household_income) AS median_household_income,
       min(poverty_rate) AS poverty_rate,
       min(deep_poverty_rate) AS deep_poverty_rate
FROM deliveries JOIN county_scd2 ON snapshot_date BETWEEN scd2_start_date AND scd2_end_date
GROUP BY ALL
