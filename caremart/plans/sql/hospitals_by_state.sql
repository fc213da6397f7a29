-- Every state known after each delivery, with each of its hospitals as it then stood, or with none.
-- uses: deliveries, state_sightings, hospital_states
SELECT states.*, hospitals.facility_id, emergency_flag_2025, birthing_friendly_flag_2025, overall_rating_2025,
       delivered.ownership_group, delivered.hospital_ownership
FROM (
    SELECT deliveries.snapshot_date, state_code, last(population ORDER BY seen.snapshot_date) AS population
    FROM deliveries JOIN state_sightings AS seen ON seen.snapshot_date <= deliveries.snapshot_date
    GROUP BY ALL
) AS states
LEFT JOIN hospital_states AS hospitals
    ON hospitals.state_code = states.state_code AND since <= states.snapshot_date AND states.snapshot_date < until
LEFT JOIN delivered_hospitals AS delivered
    ON delivered.facility_id = hospitals.facility_id AND delivered.snapshot_date = states.snapshot_date
