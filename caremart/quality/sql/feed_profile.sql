WITH cells AS (
    SELECT 'hospital_feed' AS table_name, *
    FROM (SELECT * EXCLUDE (source_file, insert_timestamp) FROM hospital_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
    UNION ALL
    SELECT 'county_dock', *
    FROM (SELECT * EXCLUDE (source_file, insert_timestamp, processed_flag, processed_date) FROM county_dock)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
)
SELECT table_name, snapshot_date, column_name,
       sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(cell, ' *'), n, 0))::BIGINT AS blank_count,
       count(cell) AS distinct_count,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
