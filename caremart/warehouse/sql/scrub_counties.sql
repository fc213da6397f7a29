-- uses: county_figures
SELECT * EXCLUDE (figures, missing, junk, income, rates),
       if(reason IS NULL, sha256(concat_ws('|', fips_code, income, rates[1], rates[2], rates[3])), NULL)
           AS record_hash
FROM (
    SELECT *,
           CASE WHEN missing + junk > 0 THEN 'non-numeric value found in one or more numeric fields'
                WHEN state_code IS NULL OR state_code NOT IN (SELECT state_code FROM state_map)
                    THEN 'invalid state code'
                WHEN coalesce(abs(income) >= 10000000000, true)
                     OR len([1 FOR rate IN rates IF abs(rate) < 100]) < 3
                    THEN 'numeric value out of range'
           END AS reason
    FROM (
        SELECT *, try_cast(figures[1] AS DECIMAL(30, 2)) AS income,
               [try_cast(figure AS DECIMAL(30, 4)) FOR figure IN figures[2:]] AS rates
        FROM county_figures
    )
)
