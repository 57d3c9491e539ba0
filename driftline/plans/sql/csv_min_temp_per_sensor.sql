-- Lowest temp per sensor id among valid lines.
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
SELECT id, min(temp) AS min_temp FROM v GROUP BY id
