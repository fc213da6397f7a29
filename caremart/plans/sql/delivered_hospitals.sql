-- The clean row that counts for each facility and delivery, with all its columns.
-- uses: clean_hospitals
SELECT *, count(*) OVER (PARTITION BY snapshot_date, facility_id) AS copies
FROM clean_hospitals AS whole_row
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, facility_id
    ORDER BY insert_timestamp DESC, record_hash DESC,
             [coalesce('+' || text, '') FOR text IN json_extract_string(to_json(whole_row), '$.*')] DESC
) = 1
