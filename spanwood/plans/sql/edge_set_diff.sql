WITH lft AS (
  SELECT graph, least(src, dst) AS src, greatest(src, dst) AS dst, weight
  FROM graph_entries WHERE src <> dst
  QUALIFY row_number() OVER (PARTITION BY graph, least(src, dst), greatest(src, dst) ORDER BY ord) = 1),
rgt AS (
  SELECT graph, least(src, dst) AS src, greatest(src, dst) AS dst, min(weight) AS weight
  FROM graph_entries WHERE src <> dst GROUP BY ALL),
net AS (
  SELECT graph, src, dst, weight, sum(d) AS n FROM (
    SELECT *, 1 AS d FROM lft UNION ALL SELECT *, -1 AS d FROM rgt)
  GROUP BY graph, src, dst, weight)
SELECT graph, CASE WHEN n > 0 THEN 'left_only' ELSE 'right_only' END AS side, src, dst, weight,
       CAST(abs(n) AS BIGINT) AS copies
FROM net WHERE n <> 0
