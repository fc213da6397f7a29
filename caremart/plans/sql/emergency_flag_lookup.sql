SELECT emergency_services, count(*) AS row_count, standardized_flag AS emergency_flag,
       if(standardized_flag IS NULL, 'invalid emergency flag value found, unmapped source value', NULL) AS reason
FROM hospital_feed
LEFT JOIN emergency_map ON source_value = emergency_services AND standardized_flag IN (0, 1)
GROUP BY ALL
