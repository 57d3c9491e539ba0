-- Words per 10-second tumbling window of arrival; commas for the comma topic, spaces elsewhere.
WITH l AS (
  SELECT arrived, line, source LIKE 'topic:words-csv/%' AS csv,
         regexp_replace(line, CASE WHEN source LIKE 'topic:words-csv/%' THEN ',+$' ELSE ' +$' END, '') AS s
  FROM text_lines WHERE line IS NOT NULL
), t AS (
  SELECT arrived,
         unnest(CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                     ELSE string_split(s, CASE WHEN csv THEN ',' ELSE ' ' END) END) AS word
  FROM l
)
SELECT make_timestamp((epoch_us(arrived) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(arrived) // 10000000) * 10000000 + 10000000) AS window_end,
       word, count(*)::BIGINT AS n
FROM t GROUP BY 1, 2, 3
