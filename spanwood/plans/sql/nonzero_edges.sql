SELECT graph, ord, src, dst, weight FROM graph_entries WHERE weight IS NULL OR weight <> 0
