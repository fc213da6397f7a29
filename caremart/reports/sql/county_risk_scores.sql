-- uses: risk_of_measures
SELECT fips_code, state_code, county_name, risk_access_index, high_risk_area,
       CASE WHEN risk_access_index >= 5 THEN 'very high' WHEN risk_access_index >= 4 THEN 'high'
            WHEN risk_access_index >= 3 THEN 'medium' ELSE 'low' END AS risk_tier,
       rank() OVER (ORDER BY risk_access_index DESC) AS national_rank,
       rank() OVER (PARTITION BY state_code ORDER BY risk_access_index DESC) AS state_rank
FROM county_scd2 NATURAL JOIN risk_of_measures
WHERE current_flag = 'Y' AND fips_code NOT LIKE '%000'
