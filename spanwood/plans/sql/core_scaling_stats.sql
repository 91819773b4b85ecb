WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs WHERE time_ms IS NOT NULL),
per AS (
  SELECT graph, cores, count(*) AS runs, avg(time_ms) AS mean_ms FROM runs
  WHERE library = 'spark' GROUP BY ALL),
base AS (SELECT graph, arg_min(mean_ms, cores) AS b FROM per GROUP BY graph)
SELECT per.graph, per.cores, per.runs, per.mean_ms, base.b / per.mean_ms AS speedup
FROM per JOIN base USING (graph)
