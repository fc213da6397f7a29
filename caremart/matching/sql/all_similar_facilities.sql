-- Every true pair of similar facilities, by counting the shared trigrams of all pairs in a state.
-- uses: delivered_hospitals
WITH texts AS (
    SELECT facility_id, state_code, lower(facility_name || ' ' || address) AS text
    FROM delivered_hospitals
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY facility_id)
), grams AS (
    SELECT facility_id, state_code, len(trigrams) AS size, unnest(trigrams) AS gram
    FROM (SELECT *, list_distinct([substr(text, i, 3) FOR i IN range(1, length(text) - 1)]) AS trigrams FROM texts)
)
SELECT a.facility_id AS facility_a, b.facility_id AS facility_b, state_code,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b USING (state_code, gram)
WHERE a.facility_id < b.facility_id
GROUP BY 1, 2, 3, a.size, b.size
HAVING similarity >= 0.7
