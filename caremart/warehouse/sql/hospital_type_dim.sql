-- uses: clean_hospitals
SELECT row_number() OVER (ORDER BY min(snapshot_date), hospital_type_normalized) AS hospital_type_dim_id,
       hospital_type_normalized AS hospital_type, min(snapshot_date) AS first_snapshot_date
FROM clean_hospitals
WHERE hospital_type_normalized IS NOT NULL
GROUP BY hospital_type_normalized
