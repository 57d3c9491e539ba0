-- Readings per sensor in 10-second tumbling windows of arrival time.
SELECT id, make_timestamp((epoch_us(pt) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(pt) // 10000000) * 10000000 + 10000000) AS window_end,
       count(*)::BIGINT AS n
FROM sensor_readings WHERE id IS NOT NULL GROUP BY 1, 2, 3
