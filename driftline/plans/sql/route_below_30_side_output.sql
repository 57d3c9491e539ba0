-- Readings at or above 30 degrees to 'main', the others to 'lower_30'.
SELECT seq, id, temp, CASE WHEN temp >= 30 THEN 'main' ELSE 'lower_30' END AS branch
FROM sensor_readings WHERE temp IS NOT NULL
