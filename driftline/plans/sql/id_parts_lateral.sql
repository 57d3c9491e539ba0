-- Parts of each id split at underscores (trailing empty parts dropped), with lengths.
WITH a AS (
  SELECT seq, id, regexp_replace(id, '_+$', '') AS s FROM sensor_readings WHERE id IS NOT NULL
), b AS (
  SELECT seq, CASE WHEN s = '' AND id <> '' THEN []::VARCHAR[] ELSE string_split(s, '_') END AS toks FROM a
), c AS (
  SELECT seq, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS part FROM b
)
SELECT seq, pos, part, length(part)::INTEGER AS len FROM c
