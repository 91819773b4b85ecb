SELECT graph, ord, coalesce(weight, 1.0) AS weight_unit,
       coalesce(weight, CAST(least(src, dst) AS DOUBLE)) AS weight_min_endpoint
FROM graph_entries
