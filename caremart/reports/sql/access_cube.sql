-- uses: described_hospital_fact
SELECT snapshot_date, grouping(census_region, hospital_type, income_band)::INT AS totalled,
       census_region, hospital_type, income_band,
       count(*) AS hospitals, count(DISTINCT fips_code) AS counties,
       count(*) FILTER (high_risk_area = 1) AS high_risk_hospitals,
       avg(risk_access_index) AS avg_risk, avg(quality_score) AS avg_quality
FROM described_hospital_fact JOIN state_map USING (state_code)
GROUP BY snapshot_date, CUBE (census_region, hospital_type, income_band)
