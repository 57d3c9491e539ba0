-- Runs of consecutive readings above 30 degrees per sensor, copies counted once.
WITH o AS (
  SELECT * FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts, temp, feed ORDER BY pt, seq) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, pt, seq) - row_number() OVER (PARTITION BY id, temp > 30 ORDER BY ts, pt, seq) AS run FROM o
)
SELECT id, arg_min(seq, (ts, pt, seq)) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS n, max(temp) AS peak
FROM r WHERE temp > 30 GROUP BY id, run
