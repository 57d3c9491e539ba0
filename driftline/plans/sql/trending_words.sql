-- The ten words that gained most in each 10-minute window against the window before.
WITH t AS (
  SELECT epoch_us(arrived) // 600000000 AS w,
         unnest(string_split(line, CASE WHEN source LIKE 'topic:words-csv/%' THEN ',' ELSE ' ' END)) AS word
  FROM text_lines WHERE line IS NOT NULL
), c AS (
  SELECT w, word, count(*) AS n FROM t WHERE word <> '' GROUP BY 1, 2
), g AS (
  SELECT c.w, c.word, c.n, c.n - coalesce(p.n, 0) AS growth FROM c LEFT JOIN c p ON p.word = c.word AND p.w = c.w - 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY growth DESC, word) AS rnk FROM g
)
SELECT make_timestamp(w * 600000000) AS window_start, rnk::INT AS rnk, word, n::BIGINT AS n, growth::BIGINT AS growth FROM r WHERE rnk <= 10
