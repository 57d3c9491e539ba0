-- Readings whose 5 s window no longer accepts them (watermark at or past end + 2).
WITH r AS (
  SELECT seq, id, ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL
)
SELECT seq, id, ts, wm FROM r WHERE wm >= (ts // 5) * 5 + 7
