-- uses: county_versions
SELECT poverty_band, count(*) AS counties_in_band,
       ((sum(median_household_income) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_income
FROM county_versions
GROUP BY ALL
