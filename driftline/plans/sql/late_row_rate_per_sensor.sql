-- Readings per sensor on time, accepted late and too late for 5 s windows.
WITH r AS (
  SELECT id, ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL
), c AS (
  SELECT id, CASE WHEN wm IS NULL OR wm < (ts // 5) * 5 + 5 THEN 'on_time'
                  WHEN wm < (ts // 5) * 5 + 7 THEN 'late_accepted' ELSE 'too_late' END AS cls FROM r
)
SELECT id, count(*) FILTER (WHERE cls = 'on_time')::BIGINT AS on_time,
       count(*) FILTER (WHERE cls = 'late_accepted')::BIGINT AS late_accepted,
       count(*) FILTER (WHERE cls = 'too_late')::BIGINT AS too_late
FROM c GROUP BY id
