-- uses: hospital_scd3
SELECT * FROM (
    SELECT facility_id,
           unnest([{column_name: 'hospital_name', stored_value: hospital_name, latest_value: facility_name},
                   ('address', stored.address, latest.address),
                   ('city', city, city_town),
                   ('state_code', stored.state_code, left(latest.state_code, 2)),
                   ('zip_code', stored.zip_code, latest.zip_code),
                   ('county_name', county_name, county_parish),
                   ('birthing_friendly_flag_2025', birthing_friendly_flag_2025::INT::TEXT,
                    birthing_friendly_flag::TEXT),
                   ('overall_rating_2025', overall_rating_2025::TEXT, overall_rating::TEXT)
           ], recursive := true)
    FROM hospital_scd3 AS stored
    JOIN (SELECT * FROM delivered_hospitals
          QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY facility_id)) AS latest USING (facility_id)
)
WHERE stored_value IS DISTINCT FROM latest_value
