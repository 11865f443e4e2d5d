-- Chi-squared distance between exception-type shares of every pair of subdivisions.
WITH c AS (SELECT nullif(trim(exception_type, ' ' || chr(9)), '') AS t, nullif(trim(subdivision, ' ' || chr(9)), '') AS s FROM geometry_exceptions),
f AS (SELECT * FROM c WHERE t IS NOT NULL AND s IS NOT NULL),
tot AS (SELECT s, count(*) AS n FROM f GROUP BY s),
sh AS (SELECT f.s, f.t, count(*)::DOUBLE / any_value(tot.n) AS x FROM f JOIN tot ON tot.s = f.s GROUP BY f.s, f.t),
pairs AS (SELECT a.s AS sa, b.s AS sb FROM tot a JOIN tot b ON a.s < b.s),
labels AS (SELECT DISTINCT t FROM sh),
g AS (SELECT sa, sb, coalesce(a.x, 0) AS xa, coalesce(b.x, 0) AS xb FROM pairs CROSS JOIN labels l
      LEFT JOIN sh a ON a.s = sa AND a.t = l.t LEFT JOIN sh b ON b.s = sb AND b.t = l.t)
SELECT sa AS subdivision_a, sb AS subdivision_b, sum(CASE WHEN xa + xb > 0 THEN (xa - xb) ^ 2 / (xa + xb) ELSE 0 END) AS distance
FROM g GROUP BY sa, sb
