-- The deliveries in which each state has a clean county row, with its population then.
-- uses: clean_counties
SELECT state_code, snapshot_date, max(population) AS population
FROM (SELECT DISTINCT state_code, snapshot_date FROM clean_counties)
LEFT JOIN state_population USING (state_code, snapshot_date)
GROUP BY ALL
