-- uses: county_pivot
WITH arrivals AS (
    SELECT (snapshot_date, fips_code, state_code, county_name) AS place, attribute, count(*) AS n,
           min(insert_timestamp) FILTER (value <> '' AND attribute IN (
               'Median_HH_Inc_ACS', 'Poverty_Rate_ACS', 'Poverty_Rate_0_17_ACS', 'Deep_Pov_All')) AS first_figure
    FROM county_dock
    GROUP BY ALL
)
SELECT county_pivot.*, sum(n)::BIGINT AS rows_seen,
       if(count(first_figure) = 4, max(first_figure), NULL) AS completed_at
FROM county_pivot JOIN arrivals ON place IS NOT DISTINCT FROM (snapshot_date, fips_code, state_code, county_name)
GROUP BY ALL
