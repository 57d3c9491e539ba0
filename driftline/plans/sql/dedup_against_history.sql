-- First arrival of each line text that the history has never seen.
WITH f AS (
  SELECT line, arg_min(line_id, (arrived, line_id)) AS line_id
  FROM text_lines WHERE line IS NOT NULL GROUP BY line
)
SELECT line_id, line FROM f WHERE line NOT IN (SELECT line FROM seen_lines)
