-- The two largest temps per sensor, counted with repetition.
WITH r AS (
  SELECT id, temp, row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS rnk
  FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
)
SELECT id, rnk::INTEGER AS rnk, temp FROM r WHERE rnk <= 2
