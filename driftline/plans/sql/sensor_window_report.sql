-- Per sensor and 5-second event-time window over readings without redelivered copies.
WITH d AS (
  SELECT DISTINCT id, ts, temp, feed FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
)
SELECT id, make_timestamp((ts // 5) * 5 * 1000000) AS window_start, make_timestamp(((ts // 5) * 5 + 5) * 1000000) AS window_end,
       count(*)::BIGINT AS n, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM d GROUP BY 1, 2, 3
