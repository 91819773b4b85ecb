SELECT r.run_id, r.graph, coalesce(f.family, 'Unknown') AS family
FROM bench_runs r LEFT JOIN graph_families f ON r.graph = f.graph
