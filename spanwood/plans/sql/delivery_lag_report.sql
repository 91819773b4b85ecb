WITH runs AS (SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs),
lagged AS (
  SELECT library, graph,
         (epoch_us(logged_at) - epoch_us(started_at)) / 1e6 - coalesce(time_ms, 0.0) / 1000.0 AS lag_s,
         coalesce(max(started_at) OVER (PARTITION BY library, graph ORDER BY logged_at, run_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > started_at,
                  false) AS ooo
  FROM runs)
SELECT library, graph, count(*) AS runs, sum(CAST(lag_s > 3600 AS BIGINT)) AS late_runs,
       max(lag_s) AS max_lag_s, sum(CAST(ooo AS BIGINT)) AS out_of_order
FROM lagged GROUP BY ALL
