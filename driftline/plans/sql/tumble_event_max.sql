-- Highest temp and first-arriving ts per sensor and 5 s tumbling window.
WITH r AS (
  SELECT id, ts, temp, pt, seq, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
)
SELECT id, make_timestamp((ts // 5) * 5 * 1000000) AS window_start, make_timestamp(((ts // 5) * 5 + 5) * 1000000) AS window_end,
       arg_min(ts, (pt, seq)) AS ts, max(temp) AS max_temp
FROM r WHERE wm IS NULL OR wm < (ts // 5) * 5 + 5 GROUP BY 1, 2, 3
