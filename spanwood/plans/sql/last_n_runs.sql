WITH runs AS (SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs)
SELECT run_id, library, backend, graph, time_ms,
       CAST(row_number() OVER (PARTITION BY library, backend, graph
                               ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS from_last
FROM runs
QUALIFY from_last <= 15
