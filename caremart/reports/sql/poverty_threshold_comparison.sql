-- uses: described_hospital_fact
SELECT snapshot_date, poverty_band AS fraction_band,
       CASE WHEN poverty_rate >= 20 THEN 'High' WHEN poverty_rate >= 10 THEN 'Medium' ELSE 'Low' END
           AS percent_band,
       count(*) AS hospitals, count(DISTINCT fips_code) AS counties,
       count(*) FILTER (median_household_income < 50000 AND poverty_rate >= 0.20 AND deep_poverty_rate >= 0.10)
           AS high_risk_fraction,
       count(*) FILTER (median_household_income < 50000 AND poverty_rate >= 20 AND deep_poverty_rate >= 10)
           AS high_risk_percent
FROM described_hospital_fact
GROUP BY ALL
