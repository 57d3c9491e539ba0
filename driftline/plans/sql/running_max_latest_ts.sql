-- Highest temp so far with the reading's own ts.
SELECT seq, id, ts, max(temp) OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS max_temp
FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
