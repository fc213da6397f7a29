-- uses: county_scd2, hospital_scd3, state_scd1, hospital_access_fact, state_ownership_fact
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(24, 2) AS control_total
FROM (
    SELECT 'county_scd2', count(*), count(*) FILTER (current_flag = 'Y') FROM county_scd2
    UNION ALL SELECT 'hospital_scd3', count(*), sum(overall_rating_2024)::BIGINT FROM hospital_scd3
    UNION ALL SELECT 'state_scd1', count(*), sum(population)::BIGINT FROM state_scd1
    UNION ALL SELECT 'hospital_access_fact', count(*), sum(risk_access_index) FROM hospital_access_fact
    UNION ALL SELECT 'state_ownership_fact', count(*), sum(hospital_count)::BIGINT FROM state_ownership_fact
) AS totals(table_name, row_count, total)
