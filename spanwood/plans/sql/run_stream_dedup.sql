SELECT DISTINCT run_id, session_id, seq, library, backend, graph, vertices, edges, cores,
       mst_weight, mst_edges, time_ms, started_at, logged_at
FROM bench_runs
