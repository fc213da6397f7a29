-- uses: county_scd2, hospital_states, state_scd1, hospital_type_dim, hospital_ownership_dim
WITH members(dimension, natural_key, first_date, member) AS (
    SELECT 'county_scd2', fips_code, scd2_start_date, to_json(whole) FROM county_scd2 AS whole
    UNION ALL
    SELECT 'hospital_scd3', facility_id, first_date, to_json(whole) FROM hospital_states AS whole
    WHERE until = DATE '9999-12-31'
    UNION ALL
    SELECT 'state_scd1', state_code,
           (SELECT min(snapshot_date) FROM state_sightings WHERE state_code = whole.state_code), to_json(whole)
    FROM state_scd1 AS whole
    UNION ALL
    SELECT 'hospital_type_dim', hospital_type, first_snapshot_date, to_json(whole) FROM hospital_type_dim AS whole
    UNION ALL
    SELECT 'hospital_ownership_dim', ownership_group, first_snapshot_date, to_json(whole)
    FROM hospital_ownership_dim AS whole
), limits(dimension, column_name, longest, required) AS (
    VALUES ('county_scd2', 'fips_code', 5, false), ('county_scd2', 'state_code', 2, false),
           ('county_scd2', 'county_name', 100, true),
           ('hospital_scd3', 'facility_id', 20, false), ('hospital_scd3', 'hospital_name', 255, true),
           ('hospital_scd3', 'address', 255, false), ('hospital_scd3', 'city', 100, false),
           ('hospital_scd3', 'county_name', 100, false),
           ('state_scd1', 'state_code', 2, false), ('state_scd1', 'state_name', 100, false),
           ('state_scd1', 'census_region', 50, false),
           ('hospital_type_dim', 'hospital_type', 200, false),
           ('hospital_ownership_dim', 'ownership_group', 50, false)
), checked AS (
    SELECT *, member ->> column_name AS stored_value FROM members JOIN limits USING (dimension)
)
SELECT dimension, natural_key, first_date, column_name,
       if(stored_value IS NULL, 'not_null', 'max_length') AS rule, stored_value
FROM checked
WHERE length(stored_value) > longest OR required AND stored_value IS NULL
