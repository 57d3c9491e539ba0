-- Readings more than 10 degrees away from the sensor's previous reading.
WITH r AS (
  SELECT seq, id, ts, temp, lag(temp) OVER (PARTITION BY id ORDER BY pt, seq) AS prev_temp
  FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
)
SELECT seq, id, ts, prev_temp, temp FROM r WHERE abs(temp - prev_temp) > 10
