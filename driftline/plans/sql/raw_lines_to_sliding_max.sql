-- Sliding 30 s / 5 s windows over valid queue readings with a 2 s watermark.
WITH m AS (
  SELECT DISTINCT topic, slot, msg_offset, arrived, msg_key, line FROM sensor_lines
), q AS (
  SELECT *, string_split(line, ',') AS f,
         regexp_replace(string_split(line, ',')[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS ts_txt,
         regexp_replace(string_split(line, ',')[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS temp_txt
  FROM m
), v AS (
  SELECT topic, slot, msg_offset, arrived, msg_key, line, f[1] AS id,
         TRY_CAST(ts_txt AS BIGINT) AS ts, TRY_CAST(temp_txt AS DOUBLE) AS temp
  FROM q
  WHERE len(f) >= 3 AND f[1] <> ''
    AND regexp_full_match(ts_txt, '[+-]?[0-9]+') AND TRY_CAST(ts_txt AS BIGINT) >= 946684800 AND TRY_CAST(ts_txt AS BIGINT) < 4102444800
    AND regexp_full_match(temp_txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(temp_txt AS DOUBLE))
)
, w AS (
  SELECT id, ts, temp,
         max(ts) OVER (ORDER BY arrived, topic, slot, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM v
), x AS (
  SELECT id, temp, (ts // 5) * 5 - i * 5 AS s, wm FROM w, range(6) g(i)
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 30) * 1000000) AS window_end,
       max(temp) AS max_temp, count(*)::BIGINT AS n
FROM x WHERE wm IS NULL OR wm < s + 30 GROUP BY 1, 2, 3
