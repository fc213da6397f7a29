-- uses: zip_normalization
SELECT snapshot_date, reason_before AS reason, count(*) AS row_count FROM zip_normalization GROUP BY ALL
