SELECT DISTINCT graph, src, dst, weight FROM graph_entries
