WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs WHERE time_ms IS NOT NULL),
stats AS (
  SELECT graph, library, avg(time_ms) AS mean_ms, coalesce(stddev_samp(time_ms), 0.0) AS sd_ms
  FROM runs GROUP BY ALL),
grid AS (
  SELECT g.graph, l.library FROM (SELECT DISTINCT graph FROM runs) g, (SELECT DISTINCT library FROM runs) l)
SELECT grid.graph, grid.library, s.mean_ms IS NOT NULL AS measured,
       coalesce(s.mean_ms, 0.0) AS mean_ms, coalesce(s.sd_ms, 0.0) AS sd_ms
FROM grid LEFT JOIN stats s USING (graph, library)
