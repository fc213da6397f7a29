-- uses: hospital_scd3
SELECT facility_id, if(emergency_flag_2025, 1, 0.5)::DECIMAL(6, 4) AS availability_score FROM hospital_scd3
