-- uses: delivered_hospitals
WITH known AS (SELECT * FROM delivered_hospitals WHERE ownership_group <> 'OTHER')
SELECT later.facility_id, later.snapshot_date, earlier.snapshot_date AS previous_date,
       earlier.ownership_group AS from_group, later.ownership_group AS to_group,
       earlier.overall_rating AS rating_before,
       (SELECT last(overall_rating ORDER BY snapshot_date) FROM known WHERE facility_id = later.facility_id)
           AS rating_latest
FROM known AS later
ASOF JOIN known AS earlier ON later.facility_id = earlier.facility_id AND later.snapshot_date > earlier.snapshot_date
WHERE from_group <> to_group
