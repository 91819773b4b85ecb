WITH runs AS (SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs)
SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, library, graph, count(*) AS runs,
       count(time_ms) AS timed_runs, avg(time_ms) AS mean_ms, max(time_ms) AS max_ms
FROM runs GROUP BY ALL
