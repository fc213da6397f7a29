-- uses: risk_of_measures
SELECT fips_code, scd2_start_date, median_household_income, poverty_rate, deep_poverty_rate, high_risk_area
FROM county_scd2 NATURAL JOIN risk_of_measures
