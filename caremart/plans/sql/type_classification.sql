SELECT wording AS hospital_type,
       if(trim(wording, ' ') <> '', coalesce(arg_min(type_map.hospital_type, priority), 'OTHER'), NULL)
           AS hospital_type_normalized,
       min(priority) AS rule_priority, count(priority) AS rules_matched, row_count
FROM (SELECT hospital_type AS wording, count(*) AS row_count FROM hospital_feed GROUP BY ALL)
LEFT JOIN type_map ON trim(wording, ' ') <> '' AND lower(wording) LIKE '%' || lower(match_text) || '%' ESCAPE '\'
GROUP BY wording, row_count
