-- uses: county_figures
SELECT * EXCLUDE (figures, missing, junk) FROM county_figures WHERE junk > 0
