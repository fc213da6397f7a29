-- uses: clean_hospitals, clean_counties
SELECT 'hospital' AS dataset,
       unnest([{column_name: 'facility_id', rule: 'not_null', violations: count(*) - count(facility_id)},
               ('facility_name', 'not_null', count(*) - count(facility_name)),
               ('facility_id', 'max_length', count(*) FILTER (length(facility_id) > 20)),
               ('facility_name', 'max_length', count(*) FILTER (length(facility_name) > 255)),
               ('address', 'max_length', count(*) FILTER (length(address) > 255)),
               ('city_town', 'max_length', count(*) FILTER (length(city_town) > 100)),
               ('state_code', 'max_length', count(*) FILTER (length(state_code) > 2)),
               ('county_parish', 'max_length', count(*) FILTER (length(county_parish) > 100)),
               ('facility_id', 'unique', count(facility_id) - count(DISTINCT snapshot_date || facility_id))
       ], recursive := true),
       count(*) AS rows_checked
FROM clean_hospitals
UNION ALL
SELECT 'county',
       unnest([{column_name: 'fips_code', rule: 'not_null', violations: count(*) - count(fips_code)},
               ('county_name', 'not_null', count(*) - count(county_name)),
               ('fips_code', 'max_length', count(*) FILTER (length(fips_code) > 5)),
               ('county_name', 'max_length', count(*) FILTER (length(county_name) > 100)),
               ('fips_code', 'unique', count(fips_code) - count(DISTINCT snapshot_date || fips_code))
       ], recursive := true),
       count(*)
FROM clean_counties
