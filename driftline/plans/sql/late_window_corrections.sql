-- 5 s windows with readings that came after the allowed lateness of 2 s.
WITH r AS (
  SELECT id, ts, temp, (ts // 5) * 5 AS w,
         max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
), c AS (
  SELECT *, wm IS NULL OR wm < w + 7 AS live FROM r
)
SELECT id, make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 5) * 1000000) AS window_end,
       count(*) FILTER (WHERE live)::BIGINT AS live_n, max(temp) FILTER (WHERE live) AS live_max, count(*)::BIGINT AS n, max(temp) AS max_temp
FROM c GROUP BY id, w HAVING bool_or(NOT live)
