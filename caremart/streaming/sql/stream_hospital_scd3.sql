-- uses: hospital_scd3
SELECT * EXCLUDE (hospital_dim_id, address, city, zip_code) FROM hospital_scd3
