-- uses: county_versions
SELECT change_date, band_kind, from_band, to_band, count(*) AS counties,
       sum(income_change)::DECIMAL(24, 2) AS income_change_total
FROM (
    SELECT later.scd2_start_date AS change_date,
           later.median_household_income - earlier.median_household_income AS income_change,
           unnest(['poverty_band', 'income_band', 'deep_poverty_band']) AS band_kind,
           unnest([earlier.poverty_band, earlier.income_band, earlier.deep_poverty_band]) AS from_band,
           unnest([later.poverty_band, later.income_band, later.deep_poverty_band]) AS to_band
    FROM county_versions AS later
    JOIN county_versions AS earlier
        ON later.fips_code = earlier.fips_code AND later.scd2_start_date - 1 = earlier.scd2_end_date
)
GROUP BY ALL
