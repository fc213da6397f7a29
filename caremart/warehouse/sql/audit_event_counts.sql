-- The outcome events of a load of all deliveries, less their messages.
-- uses: hospital_type_dim, hospital_ownership_dim, hospital_access_fact, state_ownership_fact
WITH state_changes AS (
    SELECT *, row_number() OVER history = 1 AS is_new,
           population IS DISTINCT FROM lag(population) OVER history AS differs
    FROM state_sightings
    WINDOW history AS (PARTITION BY state_code ORDER BY snapshot_date)
), affected(snapshot_date, what) AS (
    SELECT snapshot_date, if(reason IS NULL, 'clean county', 'bad county') FROM scrub_counties
    UNION ALL SELECT snapshot_date, coalesce(regexp_extract(reason, 'zip|emergency|birthing'), 'clean hospital')
              FROM judged_hospitals
    UNION ALL SELECT scd2_start_date, 'opened' FROM county_scd2
    UNION ALL SELECT scd2_end_date + 1, 'closed' FROM county_scd2 WHERE current_flag = 'N'
    UNION ALL SELECT since, if(since = first_date, 'new hospital', 'changed hospital') FROM hospital_states
    UNION ALL SELECT snapshot_date, if(is_new, 'new state', 'changed state') FROM state_changes
              WHERE is_new OR differs
    UNION ALL SELECT first_snapshot_date, 'type' FROM hospital_type_dim
    UNION ALL SELECT first_snapshot_date, 'owner' FROM hospital_ownership_dim
    UNION ALL SELECT snapshot_date, 'hospital fact' FROM hospital_access_fact
    UNION ALL SELECT snapshot_date, 'state fact' FROM state_ownership_fact
), events(step, action_type, status, counted, also_at_zero) AS (
    VALUES ('county_pivot', 'scrub', 'success', ['clean county', 'bad county'], true),
           ('scrub_counties', 'scrub', 'warning', ['bad county'], false),
           ('scrub_counties', 'scrub', 'success', ['clean county'], true),
           ('scrub_hospitals', 'scrub', 'warning', ['zip'], false),
           ('scrub_hospitals', 'scrub', 'warning', ['emergency'], false),
           ('scrub_hospitals', 'scrub', 'warning', ['birthing'], false),
           ('scrub_hospitals', 'scrub', 'success', ['clean hospital'], true),
           ('county_scd2', 'u', 'success', ['closed'], false),
           ('county_scd2', 'i', 'success', ['opened'], false),
           ('county_scd2', 'scd2', 'success', ['closed', 'opened'], true),
           ('hospital_scd3', 'U', 'success', ['changed hospital'], true),
           ('hospital_scd3', 'I', 'success', ['new hospital'], true),
           ('state_scd1', 'U', 'success', ['changed state'], false),
           ('state_scd1', 'I', 'success', ['new state'], true),
           ('hospital_type_dim', 'i', 'success', ['type'], true),
           ('hospital_ownership_dim', 'i', 'success', ['owner'], true),
           ('hospital_access_fact', 'I', 'success', ['hospital fact'], true),
           ('state_ownership_fact', 'I', 'success', ['state fact'], true)
)
SELECT snapshot_date, step, action_type, status,
       (SELECT count(*) FROM affected
        WHERE affected.snapshot_date = deliveries.snapshot_date AND list_contains(counted, what)) AS rows_processed
FROM deliveries, events
WHERE also_at_zero OR rows_processed > 0
