WITH counted AS (
    SELECT snapshot_date, attribute, value, regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
           count(*) OVER (PARTITION BY snapshot_date, attribute, value) AS occurrences
    FROM county_dock
)
SELECT snapshot_date, attribute,
       count(*) FILTER (is_number) AS numeric_count,
       count(*) FILTER (NOT is_number) AS non_numeric_count,
       count(*) FILTER (value IS NULL) AS null_count,
       first(value ORDER BY occurrences DESC, value) FILTER (NOT is_number) AS commonest_bad_value
FROM counted
GROUP BY ALL
