-- The wide county rows, with their measures as a list and the number of missing and of junk ones.
-- uses: county_pivot
SELECT *,
       [median_household_income, poverty_rate, poverty_rate_0_17, deep_poverty_rate] AS figures,
       4 - list_count(figures) AS missing,
       len([1 FOR figure IN figures IF NOT regexp_full_match(figure, '[+-]?[0-9]+(\.[0-9]+)?')]) AS junk
FROM county_pivot
