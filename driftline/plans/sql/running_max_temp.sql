-- Highest temp so far with ts of the sensor's first reading.
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS ts,
       max(temp) OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS max_temp
FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
