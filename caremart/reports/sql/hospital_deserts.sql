-- uses: county_risk_scores, hospital_access_fact, hospital_scd3
SELECT fips_code, state_code, county_name, risk_access_index,
       count(facility_id) AS hospitals,
       count(*) FILTER (emergency_flag_2025) AS emergency_hospitals,
       count(*) FILTER (birthing_friendly_flag_2025) AS birthing_hospitals,
       CASE 0 WHEN hospitals THEN 'no hospital' WHEN emergency_hospitals THEN 'no emergency'
              WHEN birthing_hospitals THEN 'no birthing' END AS gap
FROM county_risk_scores
LEFT JOIN (
    SELECT facility_id, fips_code, emergency_flag_2025, birthing_friendly_flag_2025
    FROM hospital_access_fact JOIN hospital_scd3 USING (facility_id)
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
) USING (fips_code)
GROUP BY 1, 2, 3, 4
HAVING gap IS NOT NULL
