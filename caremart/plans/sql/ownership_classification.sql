SELECT hospital_ownership,
       if(trim(hospital_ownership, ' ') <> '', coalesce(arg_min(ownership_group, priority), 'OTHER'), NULL)
           AS ownership_group,
       min(priority) AS rule_priority, count(priority) AS rules_matched, row_count
FROM (SELECT hospital_ownership, count(*) AS row_count FROM hospital_feed GROUP BY ALL)
LEFT JOIN ownership_map
    ON trim(hospital_ownership, ' ') <> '' AND lower(hospital_ownership) LIKE '%' || match_text || '%' ESCAPE '\'
GROUP BY hospital_ownership, row_count
