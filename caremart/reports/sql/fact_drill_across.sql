-- uses: state_ownership_fact, described_hospital_fact
SELECT snapshot_date, state_code, registered_hospitals, non_profit_hospitals,
       count(facility_id) AS scored_hospitals,
       count(*) FILTER (high_risk_area = 1) AS high_risk_hospitals,
       avg(risk_access_index) AS avg_risk,
       count(facility_id) / nullif(registered_hospitals, 0) AS scored_share
FROM (
    SELECT snapshot_date, state_code, sum(hospital_count)::BIGINT AS registered_hospitals,
           sum(if(ownership_group = 'NON_PROFIT', hospital_count, 0))::BIGINT AS non_profit_hospitals
    FROM state_ownership_fact
    GROUP BY ALL
)
LEFT JOIN described_hospital_fact USING (snapshot_date, state_code)
GROUP BY 1, 2, 3, 4
