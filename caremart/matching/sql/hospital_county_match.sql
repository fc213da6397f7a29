-- uses: hospital_scd3, county_scd2
SELECT facility_id, hospital.state_code, hospital.county_name, count(fips_code) AS match_count,
       CASE match_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       first(fips_code ORDER BY scd2_start_date, fips_code) AS fips_code
FROM hospital_scd3 AS hospital
LEFT JOIN (SELECT * FROM county_scd2 WHERE current_flag = 'Y') AS county
    ON lower(county.state_code) = lower(hospital.state_code)
    AND lower(county.county_name) = lower(hospital.county_name)
GROUP BY 1, 2, 3
