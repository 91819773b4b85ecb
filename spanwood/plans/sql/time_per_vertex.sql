WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs WHERE time_ms IS NOT NULL),
both_libs AS (
  SELECT graph FROM runs WHERE library IN ('spark', 'spla') GROUP BY graph
  HAVING count(DISTINCT library) = 2),
smallest AS (SELECT graph, min(vertices) AS vertices FROM runs GROUP BY graph),
means AS (
  SELECT graph, library, avg(time_ms) AS mean_ms FROM runs
  WHERE library IN ('spark', 'spla') AND graph IN (SELECT graph FROM both_libs) GROUP BY ALL)
SELECT m.graph, m.library, m.mean_ms, s.vertices,
       CASE WHEN s.vertices <> 0 THEN m.mean_ms / s.vertices END AS ms_per_vertex
FROM means m JOIN smallest s USING (graph)
