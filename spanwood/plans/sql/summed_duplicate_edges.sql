SELECT graph, src, dst, sum(weight) AS weight, count(*) AS entries FROM graph_entries GROUP BY ALL
