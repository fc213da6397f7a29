SELECT strftime(full_date, '%Y%m%d')::INT AS date_dim_id, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, day(full_date)::INT AS day
FROM (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM (SELECT unnest([year(snapshot_date), year(insert_timestamp)]) AS year FROM hospital_feed
          UNION
          SELECT unnest([year(snapshot_date), year(insert_timestamp)]) FROM county_dock)
)
