-- Compares every unmatched spelling with every county of its state.
-- uses: hospital_county_match
WITH names AS (
    SELECT *, regexp_replace(regexp_replace(trim(lower(county_name), ' '), ' county$', ''), '\PL', '', 'g') AS letters
    FROM (SELECT state_code, county_name, count(*) AS hospitals, NULL AS fips_code
          FROM hospital_county_match WHERE status = 'unmatched' GROUP BY ALL
          UNION ALL
          SELECT state_code, county_name, NULL, fips_code FROM county_scd2 WHERE current_flag = 'Y')
    WHERE state_code IS NOT NULL AND county_name IS NOT NULL
), alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS accented
    FROM (SELECT unnest(regexp_extract_all(letters, '[^a-z]')) AS letter FROM names)
), spelt AS MATERIALIZED (
    -- levenshtein() counts bytes here, so each accented letter becomes a spare one-byte character.
    SELECT names.*, translate(letters, accented, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789') AS plain
    FROM names, alphabet
)
SELECT given.state_code, given.county_name, given.hospitals, known.fips_code AS suggested_fips,
       known.county_name AS suggested_name, levenshtein(given.plain, known.plain)::INT AS edit_distance
FROM spelt AS given
LEFT JOIN spelt AS known
    ON known.fips_code IS NOT NULL AND lower(known.state_code) = lower(given.state_code)
    AND levenshtein(given.plain, known.plain) <= 2
WHERE given.hospitals IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY given.state_code, given.county_name ORDER BY edit_distance, suggested_fips
) = 1
