WITH runs AS (SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs)
SELECT library, backend, graph, mst_weight, vertices, mst_edges FROM runs
QUALIFY row_number() OVER (PARTITION BY library, backend, graph ORDER BY started_at DESC, run_id DESC) = 1
