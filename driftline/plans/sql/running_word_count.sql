-- Running occurrences of each word in token arrival order (arrived, line_id, pos).
WITH l AS (
  SELECT line_id, arrived, line, regexp_replace(line, ' +$', '') AS s FROM text_lines
  WHERE line IS NOT NULL AND (source LIKE 'topic:words/%' OR source LIKE 'landing/%')
), a AS (
  SELECT line_id, arrived, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS toks FROM l
), t AS (
  SELECT line_id, arrived, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS word FROM a
)
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrived, line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM t
