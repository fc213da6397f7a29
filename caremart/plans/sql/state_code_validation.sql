-- uses: county_pivot
SELECT state_code, count(*) AS row_count, bool_or(state_name IS NOT NULL) AS state_known
FROM county_pivot LEFT JOIN state_map USING (state_code)
GROUP BY ALL
