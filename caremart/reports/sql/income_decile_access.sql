-- uses: hospital_access_fact
WITH placed AS (
    SELECT snapshot_date, fips_code, median_household_income AS income,
           10 * (row_number() OVER (PARTITION BY snapshot_date ORDER BY income, fips_code) - 1)
               // count(*) OVER (PARTITION BY snapshot_date) + 1 AS tenth
    FROM (SELECT DISTINCT snapshot_date FROM hospital_access_fact)
    JOIN county_scd2 ON snapshot_date BETWEEN scd2_start_date AND scd2_end_date
    WHERE fips_code NOT LIKE '%000'
)
SELECT snapshot_date, tenth::INT AS decile, count(DISTINCT fips_code) AS counties,
       min(income) AS min_income, max(income) AS max_income,
       count(facility_id) AS hospitals,
       count(*) FILTER (availability_score = 1) AS emergency_hospitals,
       count(*) FILTER (facility_id IS NULL) AS counties_without_hospital,
       avg(quality_score) AS avg_quality
FROM placed LEFT JOIN hospital_access_fact USING (snapshot_date, fips_code)
GROUP BY ALL
