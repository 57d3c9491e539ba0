-- Parse every distinct message: valid readings typed, the rest flagged.
WITH m AS (
  SELECT DISTINCT topic, slot, msg_offset, line FROM sensor_lines
), p AS (
  SELECT *, string_split(line, ',') AS f FROM m
), q AS (
  SELECT topic, slot, msg_offset, line, f,
         regexp_replace(f[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS ts_txt,
         regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS temp_txt
  FROM p
), r AS (
  SELECT *,
    len(f) >= 3 AND f[1] <> ''
    AND regexp_full_match(ts_txt, '[+-]?[0-9]+') AND TRY_CAST(ts_txt AS BIGINT) >= 946684800 AND TRY_CAST(ts_txt AS BIGINT) < 4102444800
    AND regexp_full_match(temp_txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(temp_txt AS DOUBLE)) AS ok
  FROM q
)
SELECT topic, slot, msg_offset, coalesce(ok, false) AS ok,
       CASE WHEN ok THEN f[1] END AS id,
       CASE WHEN ok THEN TRY_CAST(ts_txt AS BIGINT) END AS ts,
       CASE WHEN ok THEN TRY_CAST(temp_txt AS DOUBLE) END AS temp,
       line
FROM r
