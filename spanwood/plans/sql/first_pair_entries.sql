SELECT graph, least(src, dst) AS src, greatest(src, dst) AS dst, ord, weight_raw, weight
FROM graph_entries WHERE src <> dst
QUALIFY row_number() OVER (PARTITION BY graph, least(src, dst), greatest(src, dst) ORDER BY ord) = 1
