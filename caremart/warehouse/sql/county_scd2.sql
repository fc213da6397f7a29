-- uses: clean_counties
WITH batches AS (
    SELECT * FROM clean_counties
    WHERE fips_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, fips_code
        ORDER BY record_hash DESC, state_code DESC NULLS LAST, county_name DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM batches
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY fips_code ORDER BY snapshot_date)
)
SELECT row_number() OVER (ORDER BY snapshot_date, fips_code) AS county_dim_id,
       * EXCLUDE (snapshot_date),
       snapshot_date AS scd2_start_date,
       lead(snapshot_date - 1, 1, DATE '9999-12-31') OVER (PARTITION BY fips_code ORDER BY snapshot_date)
           AS scd2_end_date,
       if(scd2_end_date = DATE '9999-12-31', 'Y', 'N') AS current_flag
FROM changes
