-- uses: scrub_hospitals
SELECT if(reason IS NULL, 'staging', 'infirmary') AS sink, * FROM scrub_hospitals
