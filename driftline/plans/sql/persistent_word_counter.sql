-- Stored totals plus this run's counts of the space topic's words.
WITH l AS (
  SELECT line, regexp_replace(line, ' +$', '') AS s FROM text_lines
  WHERE line IS NOT NULL AND source LIKE 'topic:words/%'
), t AS (
  SELECT unnest(CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS word FROM l
), c AS (
  SELECT word, n FROM word_totals
  UNION ALL SELECT word, 1 FROM t
)
SELECT word, sum(n)::BIGINT AS n FROM c GROUP BY word
