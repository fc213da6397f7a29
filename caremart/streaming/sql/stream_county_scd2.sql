-- uses: county_scd2
SELECT * EXCLUDE (county_dim_id) FROM county_scd2
