SELECT snapshot_date, fips_code, state_code, county_name,
       max(figure) FILTER (attribute = 'Median_HH_Inc_ACS') AS median_household_income,
       max(figure) FILTER (attribute = 'Poverty_Rate_ACS') AS poverty_rate,
       max(figure) FILTER (attribute = 'Poverty_Rate_0_17_ACS') AS poverty_rate_0_17,
       max(figure) FILTER (attribute = 'Deep_Pov_All') AS deep_poverty_rate
FROM (SELECT *, nullif(value, '') AS figure FROM county_dock)
GROUP BY ALL
