-- Final totals of 30 s windows sliding by 5 s with lateness decided per window.
WITH r AS (
  SELECT id, ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM sensor_readings WHERE id IS NOT NULL
), x AS (
  SELECT id, (ts // 5) * 5 - i * 5 AS s, wm FROM r, range(6) g(i)
), c AS (
  SELECT id, s, CASE WHEN wm IS NULL OR wm < s + 30 THEN 'on_time' WHEN wm < s + 32 THEN 'late_accepted' ELSE 'too_late' END AS cls FROM x
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 30) * 1000000) AS window_end,
       count(*)::BIGINT AS n, count(*) FILTER (WHERE cls = 'late_accepted')::BIGINT AS late_n
FROM c WHERE cls <> 'too_late' GROUP BY 1, 2, 3
