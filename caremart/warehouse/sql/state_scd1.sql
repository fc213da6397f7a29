-- uses: state_sightings
SELECT row_number() OVER (ORDER BY min(snapshot_date), state_code) AS state_dim_id,
       state_code, state_name, census_region,
       last(population ORDER BY snapshot_date) AS population,
       'Y' AS current_flag,
       count(*) FILTER (changed) AS times_updated
FROM (
    SELECT *, row_number() OVER history > 1 AND population IS DISTINCT FROM lag(population) OVER history AS changed
    FROM state_sightings
    WINDOW history AS (PARTITION BY state_code ORDER BY snapshot_date)
)
JOIN state_map USING (state_code)
GROUP BY state_code, state_name, census_region
