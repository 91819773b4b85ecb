SELECT graph, ord, src, dst, weight, false AS mirrored FROM graph_entries
UNION ALL
SELECT graph, ord, dst AS src, src AS dst, weight, true AS mirrored FROM graph_entries WHERE src <> dst
