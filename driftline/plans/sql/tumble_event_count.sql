-- Readings per sensor in 5 s tumbling windows that the watermark still accepts.
WITH r AS (
  SELECT id, ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL
)
SELECT id, make_timestamp((ts // 5) * 5 * 1000000) AS window_start, make_timestamp(((ts // 5) * 5 + 5) * 1000000) AS window_end,
       count(*)::BIGINT AS n
FROM r WHERE wm IS NULL OR wm < (ts // 5) * 5 + 5 GROUP BY 1, 2, 3
