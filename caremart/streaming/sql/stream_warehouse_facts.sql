-- uses: hospital_access_fact, state_ownership_fact
SELECT 'hospital_access_fact' AS fact_table, * FROM hospital_access_fact
UNION ALL BY NAME
SELECT 'state_ownership_fact' AS fact_table, * FROM state_ownership_fact
