-- uses: hospital_quality
SELECT facility_id, quality_score FROM hospital_quality WHERE until = DATE '9999-12-31'
