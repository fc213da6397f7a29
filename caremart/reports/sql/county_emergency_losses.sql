-- uses: hospital_access_fact
WITH snapshots AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM hospital_access_fact)
), covered AS (
    SELECT fips_code, snapshot_date AS covered_on, count(*) AS hospitals
    FROM hospital_access_fact WHERE availability_score = 1 GROUP BY ALL
)
SELECT fips_code, snapshot_date, hospitals AS emergency_before,
       (SELECT count(*) FROM hospital_access_fact AS fact
        WHERE fact.fips_code = earlier.fips_code AND fact.snapshot_date = snapshots.snapshot_date)
           AS hospitals_left,
       (SELECT min(covered_on) FROM covered
        WHERE fips_code = earlier.fips_code AND covered_on > snapshot_date) AS restored_on
FROM snapshots JOIN covered AS earlier ON covered_on = previous_date
WHERE NOT EXISTS (SELECT 1 FROM covered WHERE fips_code = earlier.fips_code AND covered_on = snapshot_date)
