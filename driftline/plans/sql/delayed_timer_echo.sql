-- Every reading, plus one timer per sensor and distinct (arrival in ms + 2 s).
SELECT 'row' AS kind, seq, id, pt::TIMESTAMP AS at FROM sensor_readings WHERE id IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, id, make_timestamp((epoch_us(pt) // 1000) * 1000 + 2000000) AS at
FROM sensor_readings WHERE id IS NOT NULL
