-- The hospital states with their quality score.
-- uses: hospital_states
SELECT *, try_cast(0.7 * overall_rating_2025 + if(birthing_friendly_flag_2025, 0.2, 0)
                   + if(emergency_flag_2025, 0.1, 0) AS DECIMAL(6, 4)) AS quality_score
FROM hospital_states
