-- uses: county_scd2, hospital_scd3
SELECT 'county' AS dimension, fips_code AS natural_key, scd2_start_date AS first_date,
       county_dim_id AS surrogate_id
FROM county_scd2
UNION
SELECT 'hospital', facility_id, first_date, hospital_dim_id
FROM hospital_scd3 JOIN hospital_states USING (facility_id)
