-- Readings of the sensor with event time at or before this one.
SELECT seq, id, ts,
       count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM sensor_readings WHERE id IS NOT NULL
