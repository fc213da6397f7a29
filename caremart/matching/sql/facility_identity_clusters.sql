-- uses: delivered_hospitals
WITH RECURSIVE contacts AS (
    SELECT facility_id, digits AS contact
    FROM (SELECT facility_id, regexp_replace(telephone_number, '[^0-9]', '', 'g') AS digits FROM delivered_hospitals)
    WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
    UNION
    SELECT facility_id, zip_code || '@' || nullif(trim(lower(address), ' '), '') FROM delivered_hospitals
), links AS (
    SELECT DISTINCT a.facility_id AS reached, b.facility_id AS onward
    FROM contacts AS a JOIN contacts AS b USING (contact)
), reach AS (
    SELECT facility_id, facility_id AS reached FROM delivered_hospitals
    UNION
    SELECT facility_id, onward FROM reach JOIN links USING (reached)
)
SELECT facility_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
