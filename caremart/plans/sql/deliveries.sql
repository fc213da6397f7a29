-- The snapshot dates of either feed.
SELECT snapshot_date FROM hospital_feed UNION SELECT snapshot_date FROM county_dock
