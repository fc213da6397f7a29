-- uses: clean_hospitals
SELECT row_number() OVER (ORDER BY min(snapshot_date), ownership_group) AS hospital_ownership_dim_id,
       ownership_group, min(origin) AS origin, min(snapshot_date) AS first_snapshot_date
FROM (SELECT ownership_group, 'scrubbed' AS origin, snapshot_date FROM clean_hospitals
      UNION
      SELECT ownership_map.ownership_group, 'exact', snapshot_date
      FROM clean_hospitals JOIN ownership_map ON lower(hospital_ownership) = lower(match_text))
WHERE ownership_group <> 'UNKNOWN'
GROUP BY ownership_group
UNION ALL
SELECT -1, 'UNKNOWN', 'reserved', NULL
