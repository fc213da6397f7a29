-- uses: delivered_hospitals, hospital_access_fact, county_versions
WITH latest AS (
    SELECT facility_id, hospital_type_normalized, ownership_group AS ownership_group_2025
    FROM delivered_hospitals
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY facility_id)
), displaced AS (
    SELECT facility_id, ownership_group AS ownership_group_2024
    FROM delivered_hospitals JOIN latest USING (facility_id)
    WHERE ownership_group IS DISTINCT FROM ownership_group_2025
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY facility_id)
)
SELECT facility_id, snapshot_date, poverty_band, income_band, deep_poverty_band,
       hospital_type_normalized AS hospital_type, ownership_group_2025, ownership_group_2024
FROM latest
LEFT JOIN displaced USING (facility_id)
LEFT JOIN hospital_access_fact USING (facility_id)
LEFT JOIN county_versions USING (fips_code, county_start_date)
