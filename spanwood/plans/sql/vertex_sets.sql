WITH ends AS (
  SELECT DISTINCT graph, src AS vertex FROM graph_entries
  UNION SELECT DISTINCT graph, dst FROM graph_entries),
sizes AS (
  SELECT graph, n_rows FROM graph_meta
  WHERE n_rows IS NOT NULL AND graph IN (SELECT graph FROM graph_entries))
SELECT graph, unnest(range(1, n_rows + 1)) AS vertex FROM sizes
UNION ALL
SELECT e.graph, e.vertex FROM ends e LEFT JOIN sizes s USING (graph)
WHERE s.n_rows IS NULL OR e.vertex < 1 OR e.vertex > s.n_rows
