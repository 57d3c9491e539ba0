-- Count and temps in arrival order per sensor and 10-second arrival-time window.
SELECT id, make_timestamp((epoch_us(pt) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(pt) // 10000000) * 10000000 + 10000000) AS window_end,
       count(*)::BIGINT AS n, list(temp ORDER BY pt, seq) AS temps
FROM sensor_readings WHERE id IS NOT NULL GROUP BY 1, 2, 3
