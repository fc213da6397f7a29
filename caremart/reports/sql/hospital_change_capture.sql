-- uses: register_deliveries, delivered_hospitals
WITH listed AS (
    SELECT facility_id, delivery_no, record_hash,
           [facility_name, address, city_town, state_code, zip_code, county_parish, telephone_number,
            hospital_type, hospital_ownership, emergency_services, birthing_friendly_designation,
            hospital_overall_rating] AS cells
    FROM delivered_hospitals JOIN register_deliveries USING (snapshot_date)
), compared AS (
    SELECT facility_id, delivery_no, later.record_hash <> earlier.record_hash AS hash_changed,
           CASE WHEN earlier.cells IS NULL THEN 'insert' WHEN later.cells IS NULL THEN 'delete' ELSE 'update' END
               AS change_type,
           list_filter(
               ['facility_name', 'address', 'city_town', 'state_code', 'zip_code', 'county_parish',
                'telephone_number', 'hospital_type', 'hospital_ownership', 'emergency_services',
                'birthing_friendly_designation', 'hospital_overall_rating'],
               lambda name, i: later.cells[i] IS DISTINCT FROM earlier.cells[i]) AS differing
    FROM listed AS later
    FULL JOIN (SELECT * REPLACE (delivery_no + 1 AS delivery_no) FROM listed) AS earlier
        USING (facility_id, delivery_no)
)
SELECT snapshot_date, facility_id, change_type,
       if(change_type = 'update', array_to_string(differing, ','), NULL) AS changed_columns, hash_changed
FROM compared JOIN register_deliveries USING (delivery_no)
WHERE delivery_no > 1 AND (change_type <> 'update' OR len(differing) > 0)
