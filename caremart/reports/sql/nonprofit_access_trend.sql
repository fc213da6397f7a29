-- uses: hospitals_by_state
SELECT *, per_100k - lag(per_100k) OVER (PARTITION BY state_code ORDER BY snapshot_date) AS change,
       ['worsening', 'flat', 'improving'][sign(change) + 2] AS direction
FROM (
    SELECT snapshot_date, state_code,
           count(*) FILTER (ownership_group = 'NON_PROFIT') AS non_profit_hospital_count,
           (non_profit_hospital_count * 100000000 // nullif(population, 0) * 0.001)::DECIMAL(20, 2) AS per_100k
    FROM hospitals_by_state
    GROUP BY snapshot_date, state_code, population
)
