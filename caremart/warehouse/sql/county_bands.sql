-- uses: county_versions
SELECT fips_code, scd2_start_date, current_flag, poverty_band, income_band, deep_poverty_band FROM county_versions
