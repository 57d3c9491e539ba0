-- The two largest temps per sensor, counted with repetition.
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY temp DESC))::INTEGER AS rnk, temp
FROM sensor_readings
WHERE id IS NOT NULL AND temp IS NOT NULL
QUALIFY rnk <= 2
