-- uses: hospital_scd3
SELECT state_code, count(*) AS hospitals, count(emergency_flag_2024) AS changed,
       count(*) FILTER (overall_rating_2025 > overall_rating_2024) AS rating_up,
       count(*) FILTER (overall_rating_2025 < overall_rating_2024) AS rating_down,
       count(*) FILTER (emergency_flag_2025 AND NOT emergency_flag_2024) AS emergency_gained,
       count(*) FILTER (emergency_flag_2024 AND NOT emergency_flag_2025) AS emergency_lost,
       count(*) FILTER (birthing_friendly_flag_2025 AND NOT birthing_friendly_flag_2024) AS birthing_gained,
       count(*) FILTER (birthing_friendly_flag_2024 AND NOT birthing_friendly_flag_2025) AS birthing_lost
FROM hospital_scd3
GROUP BY ALL
