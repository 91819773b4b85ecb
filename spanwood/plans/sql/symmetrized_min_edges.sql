SELECT graph, least(src, dst) AS src, greatest(src, dst) AS dst, min(weight) AS weight
FROM graph_entries WHERE src <> dst GROUP BY ALL
