-- Each hospital's dimension row after each delivery that changed it, and until when it stood.
-- uses: delivered_hospitals
SELECT facility_id,
       snapshot_date AS since,
       lead(snapshot_date, 1, DATE '9999-12-31') OVER history AS until,
       first(snapshot_date) OVER history AS first_date,
       first(facility_name) OVER history AS hospital_name,
       first(address) OVER history AS address,
       first(city_town) OVER history AS city,
       first(left(state_code, 2)) OVER history AS state_code,
       first(zip_code) OVER history AS zip_code,
       first(county_parish) OVER history AS county_name,
       emergency_flag::BOOLEAN AS emergency_flag_2025,
       birthing_friendly_flag::BOOLEAN AS birthing_friendly_flag_2025,
       overall_rating AS overall_rating_2025,
       lag(emergency_flag::BOOLEAN) OVER history AS emergency_flag_2024,
       lag(birthing_friendly_flag::BOOLEAN) OVER history AS birthing_friendly_flag_2024,
       lag(overall_rating) OVER history AS overall_rating_2024,
       record_hash
FROM (
    SELECT * FROM delivered_hospitals
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY facility_id ORDER BY snapshot_date)
)
WINDOW history AS (PARTITION BY facility_id ORDER BY snapshot_date)
