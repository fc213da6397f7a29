-- uses: state_ownership_fact, state_scd1
SELECT rank() OVER (ORDER BY hospital_count / nullif(population, 0) NULLS LAST, state_code, snapshot_date) AS rank,
       snapshot_date, state_code, state_name, hospital_count AS non_profit_hospital_count, population,
       (hospital_count * 100000000 // nullif(population, 0) * 0.001)::DECIMAL(20, 2)
           AS non_profit_hospitals_per_100k
FROM state_ownership_fact JOIN state_scd1 USING (state_code)
WHERE ownership_group = 'NON_PROFIT'
