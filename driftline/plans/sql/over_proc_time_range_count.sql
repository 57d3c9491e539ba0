-- Readings of the sensor that arrived within the 10 seconds up to this one.
SELECT seq, id,
       count(*) OVER (PARTITION BY id ORDER BY pt RANGE BETWEEN INTERVAL 10 SECONDS PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM sensor_readings WHERE id IS NOT NULL
