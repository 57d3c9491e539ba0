-- Words of the comma topic and their totals.
WITH l AS (
  SELECT line, regexp_replace(line, ',+$', '') AS s FROM text_lines
  WHERE line IS NOT NULL AND source LIKE 'topic:words-csv/%'
), t AS (
  SELECT unnest(CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(s, ',') END) AS word FROM l
)
SELECT word, count(*)::BIGINT AS n FROM t GROUP BY word
