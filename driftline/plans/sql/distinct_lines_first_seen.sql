-- Earliest arrival and number of occurrences of each distinct line text.
SELECT line, arg_min(line_id, (arrived, line_id)) AS first_line_id, count(*)::BIGINT AS n
FROM text_lines WHERE line IS NOT NULL GROUP BY line
