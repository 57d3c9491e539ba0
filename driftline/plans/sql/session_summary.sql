-- Event-time sessions per sensor (gap over 5 s starts one) with count and temp range.
WITH r AS (
  SELECT id, ts, temp, pt, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, pt, seq) AS prev
  FROM sensor_readings WHERE id IS NOT NULL
), s AS (
  SELECT id, ts, temp, sum(CASE WHEN prev IS NULL OR ts - prev > 5 THEN 1 ELSE 0 END)
           OVER (PARTITION BY id ORDER BY ts, pt, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT id, make_timestamp(min(ts) * 1000000) AS window_start, make_timestamp((max(ts) + 5) * 1000000) AS window_end,
       count(*)::BIGINT AS n, min(temp) AS min_temp, max(temp) AS max_temp
FROM s GROUP BY id, sid
