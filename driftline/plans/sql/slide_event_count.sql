-- Readings per sensor in 10 s windows sliding by 5 s that the watermark still accepts.
WITH r AS (
  SELECT id, ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL
), x AS (
  SELECT id, (ts // 5) * 5 - i * 5 AS s, wm FROM r, range(2) g(i)
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end, count(*)::BIGINT AS n
FROM x WHERE wm IS NULL OR wm < s + 10 GROUP BY 1, 2, 3
