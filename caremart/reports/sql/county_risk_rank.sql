-- uses: hospital_access_fact
SELECT snapshot_date, facility_id, fips_code, county_start_date, risk_access_index,
       rank() OVER (PARTITION BY fips_code, county_start_date ORDER BY overall_rank) AS county_rank, overall_rank
FROM (SELECT *, rank() OVER (ORDER BY risk_access_index DESC, facility_id, snapshot_date) AS overall_rank
      FROM hospital_access_fact)
