WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(trim(library)) AS library) FROM bench_runs
  WHERE time_ms IS NOT NULL AND seq > 3),
agg AS (
  SELECT library, backend, count(*) AS n, count(DISTINCT edges) AS dx,
         covar_samp(CAST(edges AS DOUBLE), time_ms) AS cxy, var_samp(CAST(edges AS DOUBLE)) AS vx,
         var_samp(time_ms) AS vy, avg(CAST(edges AS DOUBLE)) AS mx, avg(time_ms) AS my
  FROM runs GROUP BY ALL)
SELECT library, backend, n,
       CASE WHEN dx >= 2 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN dx >= 2 THEN cxy / vx END AS slope,
       CASE WHEN dx >= 2 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM agg
