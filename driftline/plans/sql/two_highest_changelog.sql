-- Top two temps per sensor before and after each reading, emitted as a changelog.
-- The second largest of a prefix (with repetition) is the largest least(temp, max of the readings before it).
WITH a AS (
  SELECT seq, id, pt, temp,
         max(temp) OVER (PARTITION BY id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m1b
  FROM sensor_readings WHERE id IS NOT NULL AND temp IS NOT NULL
), b AS (
  SELECT *, CASE WHEN m1b IS NULL THEN NULL ELSE least(temp, m1b) END AS z FROM a
), r AS (
  SELECT seq, id, m1b, greatest(m1b, temp) AS m1a,
         max(z) OVER (PARTITION BY id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m2b,
         max(z) OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS m2a
  FROM b
), p AS (
  SELECT seq, id, 'old' AS side, 1 AS rnk, m1b AS temp FROM r WHERE m1b IS NOT NULL
  UNION ALL SELECT seq, id, 'old', 2, m2b FROM r WHERE m2b IS NOT NULL
  UNION ALL SELECT seq, id, 'new', 1, m1a FROM r WHERE m1a IS NOT NULL
  UNION ALL SELECT seq, id, 'new', 2, m2a FROM r WHERE m2a IS NOT NULL
)
SELECT o.seq, false AS is_insert, o.id, o.rnk::INTEGER AS rnk, o.temp FROM p o
WHERE o.side = 'old' AND NOT EXISTS (SELECT 1 FROM p n WHERE n.side = 'new' AND n.seq = o.seq AND n.rnk = o.rnk AND n.temp = o.temp)
UNION ALL
SELECT n.seq, true AS is_insert, n.id, n.rnk::INTEGER AS rnk, n.temp FROM p n
WHERE n.side = 'new' AND NOT EXISTS (SELECT 1 FROM p o WHERE o.side = 'old' AND o.seq = n.seq AND o.rnk = n.rnk AND o.temp = n.temp)
