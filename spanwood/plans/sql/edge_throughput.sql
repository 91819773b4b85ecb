WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs WHERE time_ms > 0),
eps AS (
  SELECT library, backend, graph,
         CASE WHEN library = 'spark' THEN CAST(edges AS DOUBLE) ELSE edges / 2.0 END
           / (time_ms / 1000.0) AS eps
  FROM runs)
SELECT library, backend, graph, count(*) AS runs, avg(eps) AS mean_eps, max(eps) AS best_eps
FROM eps GROUP BY ALL
