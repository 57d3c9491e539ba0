-- Event-time sessions (gap 5 s) over readings not dropped as late.
WITH r AS (
  SELECT id, ts, pt, seq, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL
), k AS (
  SELECT id, ts, pt, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, pt, seq) AS prev FROM r WHERE wm IS NULL OR ts + 5 > wm
), s AS (
  SELECT id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 5 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, pt, seq ROWS UNBOUNDED PRECEDING) AS sid FROM k
)
SELECT id, make_timestamp(min(ts) * 1000000) AS window_start, make_timestamp((max(ts) + 5) * 1000000) AS window_end, count(*)::BIGINT AS n
FROM s GROUP BY id, sid
