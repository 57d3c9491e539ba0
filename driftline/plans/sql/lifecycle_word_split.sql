-- Tokens of every line split at single spaces, with 0-based positions.
WITH l AS (
  SELECT line_id, line, regexp_replace(line, ' +$', '') AS s FROM text_lines WHERE line IS NOT NULL
), a AS (
  SELECT line_id, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS toks FROM l
)
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS word FROM a
