-- Words of all lines except the exact word 'hello'.
WITH l AS (
  SELECT line, regexp_replace(line, ' +$', '') AS s FROM text_lines WHERE line IS NOT NULL
), t AS (
  SELECT unnest(CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS word FROM l
)
SELECT word, count(*)::BIGINT AS n FROM t WHERE word <> 'hello' GROUP BY word
