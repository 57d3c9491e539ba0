-- High readings as (id, temp), low readings as (id, ts, temp).
SELECT seq, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS kind, id,
       CASE WHEN temp > 30 THEN NULL ELSE ts END AS ts, temp
FROM sensor_readings WHERE temp IS NOT NULL
