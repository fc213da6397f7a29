-- The county dimension with its bands, each version also under the name that the fact gives its start.
-- uses: county_scd2
SELECT *,
       scd2_start_date AS county_start_date,
       CASE WHEN poverty_rate >= 0.20 THEN 'High' WHEN poverty_rate >= 0.10 THEN 'Medium' ELSE 'Low' END
           AS poverty_band,
       CASE WHEN median_household_income < 50000 THEN 'Below Average'
            WHEN median_household_income <= 80000 THEN 'Average'
            ELSE 'Above Average' END AS income_band,
       CASE WHEN deep_poverty_rate >= 15 THEN 'High' WHEN deep_poverty_rate >= 5 THEN 'Moderate' ELSE 'Low' END
           || ' Deep Poverty' AS deep_poverty_band
FROM county_scd2
