-- uses: judged_hospitals
SELECT window_start, state_code, count(*) AS landed, count(reason) AS rejected, rejected / landed AS reject_rate,
       landed >= 20 AND rejected * 10 > landed AS alert
FROM (SELECT insert_timestamp::DATE - unnest(range(7))::INT AS window_start, state_code, reason FROM judged_hospitals)
GROUP BY 1, 2
