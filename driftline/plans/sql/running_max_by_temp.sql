-- The reading with the highest temp so far; the earliest arrival wins ties.
WITH r AS (
  SELECT seq, id,
         max(struct_pack(temp := temp, nt := -epoch_us(pt), ns := -seq, ts := ts, best_seq := seq))
           OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS b
  FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
)
SELECT seq, id, b.best_seq AS best_seq, b.ts AS ts, b.temp AS temp FROM r
