-- Readings per sensor in 15-second windows of arrival time sliding by 5 seconds.
WITH r AS (
  SELECT id, (epoch_us(pt) // 5000000) * 5000000 - i * 5000000 AS s
  FROM sensor_readings, range(3) g(i) WHERE id IS NOT NULL
)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 15000000) AS window_end, count(*)::BIGINT AS n
FROM r GROUP BY 1, 2, 3
