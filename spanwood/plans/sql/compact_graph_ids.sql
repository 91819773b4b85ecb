WITH vertices AS (
    SELECT graph, src AS vertex FROM graph_entries
    UNION
    SELECT graph, dst FROM graph_entries
), numbers AS (
    SELECT graph, vertex, row_number() OVER (PARTITION BY graph ORDER BY vertex) AS number FROM vertices
)
SELECT e.graph, e.ord, s.number AS src, d.number AS dst, e.weight
FROM graph_entries e
JOIN numbers s ON s.graph = e.graph AND s.vertex = e.src
JOIN numbers d ON d.graph = e.graph AND d.vertex = e.dst
