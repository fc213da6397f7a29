-- uses: county_risk_rank, county_risk_stats, poverty_band_income
SELECT overall_rank AS risk_rank, county_rank AS risk_rank_in_county, snapshot_date, facility_id,
       risk_access_index, county_name, state_code, hospitals_in_county, avg_county_risk, median_household_income,
       poverty_band, avg_income, median_household_income - avg_income AS income_vs_band_avg
FROM county_risk_rank NATURAL JOIN county_risk_stats NATURAL JOIN poverty_band_income
WHERE overall_rank <= 50
