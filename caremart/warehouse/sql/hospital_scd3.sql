-- uses: hospital_states
SELECT row_number() OVER (ORDER BY first_date, facility_id) AS hospital_dim_id,
       * EXCLUDE (since, until, first_date)
FROM hospital_states
WHERE until = DATE '9999-12-31'
