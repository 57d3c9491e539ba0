-- Code points of every distinct id.
SELECT DISTINCT id, length(id)::INTEGER AS len FROM sensor_readings WHERE id IS NOT NULL
