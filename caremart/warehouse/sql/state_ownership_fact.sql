-- Cutting a quotient to three decimals does not change how it is rounded to two.
-- uses: hospitals_by_state
SELECT snapshot_date, state_code, coalesce(ownership_group, 'UNKNOWN') AS ownership_group,
       count(facility_id) AS hospital_count,
       try_cast(count(facility_id) * 100000000 // nullif(population, 0) * 0.001 AS DECIMAL(10, 2))
           AS hospitals_per_100k,
       try_cast(count(*) FILTER (birthing_friendly_flag_2025) * 100000000 // nullif(population, 0) * 0.001
                AS DECIMAL(10, 2)) AS safe_birthing_places_per_100k,
       try_cast(count(*) FILTER (emergency_flag_2025) * 100000000 // nullif(population, 0) * 0.001
                AS DECIMAL(10, 2)) AS emergency_hospital_access_per_100k,
       try_cast((sum(overall_rating_2025) * 1000 // nullif(count(overall_rating_2025), 0))::BIGINT * 0.001
                AS DECIMAL(10, 2)) AS average_hospital_rating
FROM hospitals_by_state
GROUP BY 1, 2, 3, population
