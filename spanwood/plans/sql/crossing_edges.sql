SELECT graph, ord, src, dst, weight,
       CAST(floor(src / 1024.0) AS BIGINT) AS src_block, CAST(floor(dst / 1024.0) AS BIGINT) AS dst_block
FROM graph_entries
WHERE CAST(floor(src / 1024.0) AS BIGINT) <> CAST(floor(dst / 1024.0) AS BIGINT)
