-- The register rows that pass the scrub, with all that it derives.
-- uses: judged_hospitals, ownership_classification, type_classification
SELECT judged.*, ownership_group, hospital_type_normalized,
       sha256(concat_ws('|', facility_id, emergency_flag, birthing_friendly_flag, hospital_overall_rating))
           AS record_hash,
       if(regexp_full_match(hospital_overall_rating, '[0-9]+'), try_cast(hospital_overall_rating AS INT), NULL)
           AS overall_rating
FROM judged_hospitals AS judged
JOIN ownership_classification AS owners ON owners.hospital_ownership IS NOT DISTINCT FROM judged.hospital_ownership
JOIN type_classification AS types ON types.hospital_type IS NOT DISTINCT FROM judged.hospital_type
WHERE reason IS NULL
