WITH low AS (SELECT graph, min(least(src, dst)) AS m FROM graph_entries GROUP BY graph)
SELECT e.graph, e.ord,
       e.src + CASE WHEN low.m = 0 THEN 1 ELSE 0 END AS src,
       e.dst + CASE WHEN low.m = 0 THEN 1 ELSE 0 END AS dst
FROM graph_entries e JOIN low USING (graph)
