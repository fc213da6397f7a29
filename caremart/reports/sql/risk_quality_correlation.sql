-- uses: hospital_access_fact
SELECT snapshot_date, ownership_group, count(*) AS hospitals,
       avg(risk_access_index) AS avg_risk, avg(quality_score) AS avg_quality,
       if(count(DISTINCT risk_access_index) > 1 AND count(DISTINCT quality_score) > 1,
          corr(quality_score, risk_access_index), NULL) AS correlation,
       if(count(DISTINCT risk_access_index) > 1, regr_slope(quality_score, risk_access_index), NULL) AS slope
FROM hospital_access_fact JOIN delivered_hospitals USING (snapshot_date, facility_id)
WHERE quality_score BETWEEN 0.7 AND 3.8
GROUP BY ALL
