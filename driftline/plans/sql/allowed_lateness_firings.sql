-- Firings of 5 s tumbling windows: on-time count first, then one running total per accepted late reading.
WITH r AS (
  SELECT seq, id, ts, pt, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM sensor_readings WHERE id IS NOT NULL
), c AS (
  SELECT seq, id, pt, (ts // 5) * 5 AS s,
         CASE WHEN wm IS NULL OR wm < (ts // 5) * 5 + 5 THEN 'on_time'
              WHEN wm < (ts // 5) * 5 + 7 THEN 'late_accepted' ELSE 'too_late' END AS cls
  FROM r
), o AS (
  SELECT id, s, count(*)::BIGINT AS n0 FROM c WHERE cls = 'on_time' GROUP BY id, s
), l AS (
  SELECT id, s, seq, row_number() OVER (PARTITION BY id, s ORDER BY pt, seq)::BIGINT AS k FROM c WHERE cls = 'late_accepted'
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       0::BIGINT AS firing_no, n0 AS n, NULL::BIGINT AS trigger_seq FROM o
UNION ALL
SELECT l.id, make_timestamp(l.s * 1000000), make_timestamp((l.s + 5) * 1000000), l.k, coalesce(o.n0, 0) + l.k, l.seq
FROM l LEFT JOIN o ON o.id = l.id AND o.s = l.s
