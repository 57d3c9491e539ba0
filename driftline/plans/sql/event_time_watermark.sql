-- Watermark seen by every reading: highest earlier ts minus 2.
WITH r AS (
  SELECT seq, ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings
)
SELECT seq, ts, wm, (wm IS NOT NULL AND ts < wm) AS behind FROM r
