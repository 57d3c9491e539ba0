-- Mean of the non-null temps per sensor and how many there are.
SELECT id, avg(temp) AS avg_temp, count(temp)::BIGINT AS n
FROM sensor_readings WHERE id IS NOT NULL GROUP BY id
