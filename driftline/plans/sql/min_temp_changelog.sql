-- Retract changelog of the lowest temp per sensor.
WITH r AS (
  SELECT seq, id, temp,
         min(temp) OVER (PARTITION BY id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
)
SELECT seq, true AS is_insert, id, temp AS min_temp FROM r WHERE prev_min IS NULL OR temp < prev_min
UNION ALL
SELECT seq, false AS is_insert, id, prev_min AS min_temp FROM r WHERE temp < prev_min
