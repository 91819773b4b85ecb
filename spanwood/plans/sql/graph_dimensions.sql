WITH base AS (
  SELECT graph, min(least(src, dst)) AS min_id, max(greatest(src, dst)) AS max_id, count(*) AS entries
  FROM graph_entries GROUP BY graph),
pairs AS (
  SELECT graph, count(DISTINCT (least(src, dst), greatest(src, dst))) AS u
  FROM graph_entries WHERE src <> dst GROUP BY graph),
loops AS (SELECT graph, count(DISTINCT src) AS l FROM graph_entries WHERE src = dst GROUP BY graph)
SELECT b.graph, b.min_id, b.max_id, b.entries, coalesce(p.u, 0) AS undirected_edges,
       coalesce(l.l, 0) AS loops, 2 * coalesce(p.u, 0) + coalesce(l.l, 0) AS directed_entries
FROM base b LEFT JOIN pairs p USING (graph) LEFT JOIN loops l USING (graph)
