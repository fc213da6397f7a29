-- The risk scores of every combination of measures that occurs. Points are counted in whole parts of
-- 1,500,000,000, because dividing decimals would give a double here.
-- uses: county_scd2, county_names
SELECT median_household_income, poverty_rate, deep_poverty_rate,
       (greatest((parts + 7500000) // 15000000, 100) * 0.01)::DECIMAL(6, 2) AS risk_access_index,
       (poverty_rate >= 0.20 AND median_household_income < 50000 AND deep_poverty_rate >= 0.10)::INT
           AS high_risk_area
FROM (
    SELECT *,
           6000 * (greatest(poverty_rate, 0) * 10000)::BIGINT
           + 3000 * (greatest(deep_poverty_rate, 0) * 10000)::BIGINT
           + 400 * (15000000 - (least(greatest(median_household_income, 0), 150000) * 100)::BIGINT) AS parts
    FROM (SELECT median_household_income, poverty_rate, deep_poverty_rate FROM county_scd2
          UNION
          SELECT median_household_income, poverty_rate, deep_poverty_rate FROM county_names)
)
