WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs WHERE time_ms IS NOT NULL),
s AS (
  SELECT session_id, min(graph) AS graph, min(library) AS library,
         avg(CASE WHEN seq <= 3 THEN time_ms END) AS warm_mean_ms,
         avg(CASE WHEN seq > 3 THEN time_ms END) AS steady_mean_ms
  FROM runs GROUP BY session_id)
SELECT *, CASE WHEN steady_mean_ms <> 0 THEN warm_mean_ms / steady_mean_ms END AS ratio FROM s
