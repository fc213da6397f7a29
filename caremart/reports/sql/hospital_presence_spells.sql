-- uses: register_deliveries
WITH present AS (
    SELECT *, delivery_no - 1 IS DISTINCT FROM lag(delivery_no) OVER (PARTITION BY facility_id ORDER BY delivery_no)
                  AS begins
    FROM (SELECT DISTINCT facility_id, snapshot_date FROM hospital_feed WHERE facility_id IS NOT NULL)
    JOIN register_deliveries USING (snapshot_date)
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY facility_id ORDER BY delivery_no))::INT AS spell_no,
           sum(begins::INT) OVER (PARTITION BY facility_id) AS spells
    FROM present
)
SELECT facility_id, spell_no, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS deliveries,
       CASE WHEN bool_or(next_date IS NULL) THEN 'open' WHEN spell_no < max(spells) THEN 'returned' ELSE 'gone' END
           AS ending
FROM numbered
GROUP BY facility_id, spell_no
