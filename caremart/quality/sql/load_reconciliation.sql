-- uses: hospital_access_fact
SELECT snapshot_date, state_code,
       sum(n)::BIGINT AS landed,
       sum(if(outcome = 'rejected', n, 0))::BIGINT AS rejected,
       sum(if(outcome = 'keyless', n, 0))::BIGINT AS keyless,
       sum(if(outcome = 'superseded', n, 0))::BIGINT AS superseded,
       sum(if(outcome = 'untyped', n, 0))::BIGINT AS untyped,
       sum(if(outcome = 'unmatched', n, 0))::BIGINT AS unmatched,
       sum(if(outcome = 'in_fact', n, 0))::BIGINT AS in_fact
FROM (
    SELECT snapshot_date, state_code, 1 AS n,
           CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN facility_id IS NULL THEN 'keyless'
                ELSE 'superseded' END AS outcome
    FROM judged_hospitals
    UNION ALL
    SELECT snapshot_date, state_code, -1, 'superseded' FROM delivered_hospitals
    UNION ALL
    SELECT snapshot_date, state_code, 1,
           CASE WHEN hospital_type_normalized IS NULL THEN 'untyped' WHEN fips_code IS NULL THEN 'unmatched'
                ELSE 'in_fact' END
    FROM delivered_hospitals LEFT JOIN hospital_access_fact USING (snapshot_date, facility_id)
)
GROUP BY ALL
