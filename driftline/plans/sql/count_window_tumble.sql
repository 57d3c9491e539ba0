-- Full blocks of five consecutive readings per sensor in arrival order.
WITH r AS (
  SELECT id, seq, pt, row_number() OVER (PARTITION BY id ORDER BY pt, seq) - 1 AS k
  FROM sensor_readings WHERE id IS NOT NULL
)
SELECT id, (k // 5)::BIGINT AS window_no, arg_min(seq, (pt, seq)) AS first_seq,
       arg_max(seq, (pt, seq)) AS last_seq, count(*)::BIGINT AS n
FROM r GROUP BY id, k // 5 HAVING count(*) = 5
