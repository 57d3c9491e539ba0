-- Readings of the sensor that arrived at or before this one.
SELECT seq, id,
       count(*) OVER (PARTITION BY id ORDER BY pt RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM sensor_readings WHERE id IS NOT NULL
