-- uses: clean_counties
WITH figures AS (
    SELECT snapshot_date, fips_code, state_code, county_name, measure, figure::DECIMAL(18, 6) AS figure
    FROM clean_counties
    UNPIVOT (figure FOR measure IN (median_household_income, poverty_rate, poverty_rate_0_17, deep_poverty_rate))
), centred AS (
    SELECT *, median(figure) OVER (PARTITION BY snapshot_date, state_code, measure) AS middle FROM figures
), spread AS (
    SELECT *, median(abs(figure - middle)) OVER peers AS deviation, count(*) OVER peers AS size
    FROM centred
    WINDOW peers AS (PARTITION BY snapshot_date, state_code, measure)
)
SELECT snapshot_date, fips_code, state_code, county_name, measure, figure::DOUBLE AS measure_value,
       middle::DOUBLE AS state_median, deviation::DOUBLE AS mad
FROM spread
WHERE size >= 5 AND deviation > 0 AND abs(figure - middle) > 5 * deviation
