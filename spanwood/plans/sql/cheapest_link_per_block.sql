WITH pairs AS (
  SELECT graph, least(src, dst) AS a, greatest(src, dst) AS b, min(coalesce(weight, 1.0)) AS w
  FROM graph_entries WHERE src <> dst GROUP BY ALL),
blocked AS (
  SELECT *, CAST(floor(a / 1024.0) AS BIGINT) AS ba, CAST(floor(b / 1024.0) AS BIGINT) AS bb FROM pairs),
sides AS (
  SELECT graph, ba AS block, a, b, w, bb AS other_block FROM blocked WHERE ba <> bb
  UNION ALL SELECT graph, bb, a, b, w, ba FROM blocked WHERE ba <> bb)
SELECT graph, block, a AS src, b AS dst, w AS weight, other_block FROM sides
QUALIFY row_number() OVER (PARTITION BY graph, block ORDER BY w, a, b) = 1
