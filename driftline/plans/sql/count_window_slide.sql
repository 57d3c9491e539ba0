-- Every second reading of a sensor counts its last five readings or fewer.
WITH r AS (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY pt, seq) AS k
  FROM sensor_readings WHERE id IS NOT NULL
)
SELECT id, seq AS emit_seq, least(k, 5)::BIGINT AS n FROM r WHERE k % 2 = 0
