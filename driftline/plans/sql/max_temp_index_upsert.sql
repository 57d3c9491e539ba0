-- Highest temp per sensor id.
SELECT id, max(temp) AS temp FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL GROUP BY id
