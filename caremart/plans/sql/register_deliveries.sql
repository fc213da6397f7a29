-- The register's deliveries in order, each with its neighbours.
SELECT snapshot_date,
       row_number() OVER in_order AS delivery_no,
       lag(snapshot_date) OVER in_order AS previous_date,
       lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM hospital_feed)
WINDOW in_order AS (ORDER BY snapshot_date)
