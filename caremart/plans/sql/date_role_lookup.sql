SELECT dataset,
       strftime(snapshot_date, '%Y%m%d')::INT AS date_dim_id,
       strftime(insert_timestamp, '%Y%m%d')::INT AS insert_date_dim_id,
       year(snapshot_date)::INT AS snapshot_year, quarter(snapshot_date)::INT AS snapshot_quarter,
       year(insert_timestamp)::INT AS insert_year, quarter(insert_timestamp)::INT AS insert_quarter,
       (insert_timestamp::DATE - snapshot_date)::INT AS lag_days,
       count(*) AS row_count
FROM (SELECT 'hospital' AS dataset, snapshot_date, insert_timestamp FROM hospital_feed
      UNION ALL
      SELECT 'county', snapshot_date, insert_timestamp FROM county_dock)
GROUP BY ALL
