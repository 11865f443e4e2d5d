-- Chi-squared distance of every ordered pair of subdivisions of a division.
WITH f AS (SELECT nullif(trim(defect_type, ' ' || chr(9)), '') AS t, nullif(trim(division, ' ' || chr(9)), '') AS d, nullif(trim(sub_division, ' ' || chr(9)), '') AS s FROM rail_defects WHERE t IS NOT NULL AND d IS NOT NULL AND s IS NOT NULL),
tot AS (SELECT d, s, count(*) AS n FROM f GROUP BY d, s),
sh AS (SELECT d, s, t, count(*)::DOUBLE / any_value(n) AS x FROM f JOIN tot USING (d, s) GROUP BY d, s, t),
g AS (SELECT a.d, a.s AS sa, b.s AS sb, l.t FROM tot a JOIN tot b ON a.d = b.d CROSS JOIN (SELECT DISTINCT t FROM sh) l),
v AS (SELECT g.*, coalesce(a.x, 0) AS x, coalesce(b.x, 0) AS y FROM g LEFT JOIN sh a ON a.d = g.d AND a.s = sa AND a.t = g.t LEFT JOIN sh b ON b.d = g.d AND b.s = sb AND b.t = g.t)
SELECT d AS division, sa AS sub_division_a, sb AS sub_division_b, sum(CASE WHEN x + y > 0 THEN (x - y) ^ 2 / (x + y) ELSE 0 END) AS distance FROM v GROUP BY ALL
