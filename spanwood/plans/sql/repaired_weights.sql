SELECT graph, ord,
       CASE WHEN weight IS NOT NULL AND NOT isnan(weight) AND weight > 0 AND weight <= 1023
            THEN CAST(trunc(weight) AS BIGINT)
            WHEN least(src, dst) <= 1023 THEN least(src, dst)
            ELSE least(src, dst) % 1023 + 1 END AS weight
FROM graph_entries
