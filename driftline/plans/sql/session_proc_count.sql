-- Arrival-time sessions per sensor; a gap of more than 5 seconds starts a new one.
WITH r AS (
  SELECT id, pt, seq, lag(pt) OVER (PARTITION BY id ORDER BY pt, seq) AS prev
  FROM sensor_readings WHERE id IS NOT NULL
), s AS (
  SELECT id, pt, sum(CASE WHEN prev IS NULL OR pt - prev > INTERVAL 5 SECONDS THEN 1 ELSE 0 END)
           OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT id, min(pt)::TIMESTAMP AS window_start, (max(pt) + INTERVAL 5 SECONDS)::TIMESTAMP AS window_end, count(*)::BIGINT AS n
FROM s GROUP BY id, sid
