-- uses: county_figures
SELECT * EXCLUDE (figures, missing, junk),
       if(junk > 0, 'non-numeric value found in one or more numeric fields', NULL) AS reason,
       if(junk = 0, sha256(concat_ws('|', figures[1], figures[2], figures[3], figures[4])), NULL) AS record_hash
FROM county_figures
