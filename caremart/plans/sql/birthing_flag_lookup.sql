SELECT birthing_friendly_designation, count(*) AS row_count, standardized_flag AS birthing_friendly_flag,
       if(standardized_flag IS NULL AND birthing_friendly_designation IS NOT NULL,
          'invalid birthing friendly designation, unmapped source value', NULL) AS reason
FROM hospital_feed
LEFT JOIN birthing_map ON source_value = birthing_friendly_designation AND standardized_flag IN (0, 1)
GROUP BY ALL
