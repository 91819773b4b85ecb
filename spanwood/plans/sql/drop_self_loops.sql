SELECT graph, ord, src, dst, weight FROM graph_entries WHERE src <> dst
