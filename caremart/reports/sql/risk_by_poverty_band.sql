-- uses: described_hospital_fact
WITH tiers AS (
    SELECT poverty_band, count(*) AS n, (sum(risk_access_index) * 1000)::BIGINT AS thousandths,
           histogram(least(greatest(floor(risk_access_index)::INT, 2), 5)) AS by_points
    FROM described_hospital_fact
    GROUP BY ALL
), counted AS (
    SELECT *, [coalesce(by_points[points], 0)::BIGINT FOR points IN [5, 4, 3, 2]] AS counts FROM tiers
), shared AS (
    SELECT *, [(part * 10000 // n * 0.01)::DECIMAL(4, 1) FOR part IN counts || [counts[1] + counts[2]]] AS shares
    FROM counted
)
SELECT poverty_band, n AS total_hospitals,
       counts[1] AS very_high_risk_hospitals, counts[2] AS high_risk_hospitals,
       counts[3] AS medium_risk_hospitals, counts[4] AS low_risk_hospitals,
       shares[1] AS pct_very_high_risk, shares[2] AS pct_high_risk, shares[3] AS pct_medium_risk,
       shares[4] AS pct_low_risk, shares[5] AS pct_high_or_very_high_risk,
       (thousandths // n * 0.001)::DECIMAL(6, 2) AS avg_risk_in_band
FROM shared
