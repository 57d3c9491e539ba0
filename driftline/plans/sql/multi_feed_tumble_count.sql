-- 5 s tumbling counts under the minimum of the three feeds' watermarks.
WITH r AS (
  SELECT id, ts,
    max(CASE WHEN feed = 'gw-a' THEN ts END) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
    max(CASE WHEN feed = 'gw-b' THEN ts END) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
    max(CASE WHEN feed = 'gw-c' THEN ts END) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c
  FROM sensor_readings WHERE id IS NOT NULL
), w AS (
  SELECT id, ts, CASE WHEN a IS NULL OR b IS NULL OR c IS NULL THEN NULL ELSE least(a, b, c) - 2 END AS wm FROM r
)
SELECT id, make_timestamp((ts // 5) * 5 * 1000000) AS window_start, make_timestamp(((ts // 5) * 5 + 5) * 1000000) AS window_end,
       count(*)::BIGINT AS n
FROM w WHERE wm IS NULL OR wm < (ts // 5) * 5 + 5 GROUP BY 1, 2, 3
