SELECT graph, ord, least(src, dst) AS src, greatest(src, dst) AS dst, weight FROM graph_entries
