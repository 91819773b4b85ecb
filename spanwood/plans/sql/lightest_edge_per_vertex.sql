WITH pairs AS (
  SELECT graph, least(src, dst) AS a, greatest(src, dst) AS b, min(coalesce(weight, 1.0)) AS w
  FROM graph_entries WHERE src <> dst GROUP BY ALL),
ends AS (SELECT graph, a AS vertex, a, b, w FROM pairs UNION ALL SELECT graph, b, a, b, w FROM pairs)
SELECT graph, vertex, a AS src, b AS dst, w AS weight FROM ends
QUALIFY row_number() OVER (PARTITION BY graph, vertex ORDER BY w, a, b) = 1
