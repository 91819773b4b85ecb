WITH runs AS (SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs)
SELECT graph, count(DISTINCT library) AS libraries, count(DISTINCT mst_weight) AS weights,
       count(DISTINCT mst_edges) AS edge_counts,
       count(DISTINCT mst_weight) = 1 AS weights_agree, count(DISTINCT mst_edges) = 1 AS edges_agree
FROM runs GROUP BY graph
