-- Disorder of each feed: lag behind the feed's highest earlier event time.
WITH r AS (
  SELECT feed, greatest(coalesce(max(ts) OVER (PARTITION BY feed ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0) AS lag
  FROM sensor_readings
)
SELECT feed, count(*)::BIGINT AS n, count(*) FILTER (WHERE lag > 2)::BIGINT AS behind,
       list_sort(list(lag))[((count(*) * 99 + 99) // 100)::BIGINT]::BIGINT AS delay_99,
       list_sort(list(lag))[((count(*) * 999 + 999) // 1000)::BIGINT]::BIGINT AS delay_999, max(lag)::BIGINT AS max_lag
FROM r GROUP BY feed
