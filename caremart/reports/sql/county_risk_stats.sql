-- uses: described_hospital_fact
SELECT fips_code, county_start_date, county_name, state_code, median_household_income, poverty_band,
       count(*) AS hospitals_in_county, avg(risk_access_index) AS avg_county_risk
FROM described_hospital_fact
GROUP BY ALL
