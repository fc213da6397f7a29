-- uses: delivered_hospitals
WITH reports AS (
    SELECT snapshot_date, ownership_group, unnest(['mort', 'safety', 'readm']) AS measure_group,
           unnest([[mort_facility_count, mort_better, mort_no_different, mort_worse],
                   [safety_facility_count, safety_better, safety_no_different, safety_worse],
                   [readm_facility_count, readm_better, readm_no_different, readm_worse]]) AS texts
    FROM delivered_hospitals
), judged AS (
    SELECT *, [try_cast(text AS BIGINT) FOR text IN texts IF regexp_full_match(text, '[0-9]{1,9}')] AS counts,
           len(counts) = 4 AND counts[1] = list_sum(counts[2:]) AS is_valid
    FROM reports
)
SELECT snapshot_date, ownership_group, measure_group,
       count(*) FILTER (len(counts) < 4) AS unreported,
       count(*) FILTER (len(counts) = 4 AND NOT is_valid) AS inconsistent,
       count(*) FILTER (is_valid) AS valid,
       sum(if(is_valid, counts[2], 0))::BIGINT AS better,
       sum(if(is_valid, counts[3], 0))::BIGINT AS no_different,
       sum(if(is_valid, counts[4], 0))::BIGINT AS worse,
       (better - worse) / nullif(better + no_different + worse, 0) AS net_better_share
FROM judged
GROUP BY 1, 2, 3
