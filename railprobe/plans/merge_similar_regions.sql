-- Regions linked by chains of pairs within 0.12, each named by its smallest member.
WITH RECURSIVE c AS (SELECT nullif(trim(defect_type, ' ' || chr(9)), '') AS t, nullif(trim(division, ' ' || chr(9)), '') AS d, nullif(trim(sub_division, ' ' || chr(9)), '') AS s FROM rail_defects),
f AS (SELECT * FROM c WHERE t IS NOT NULL),
tot AS (SELECT d, s, count(*) AS n FROM f GROUP BY d, s),
sh AS (SELECT f.d, f.s, f.t, count(*)::DOUBLE / any_value(tot.n) AS x FROM f JOIN tot ON tot.d = f.d AND tot.s = f.s GROUP BY f.d, f.s, f.t),
pairs AS (SELECT a.d AS da, a.s AS sa, b.d AS db, b.s AS sb FROM tot a JOIN tot b ON a.d < b.d OR (a.d = b.d AND a.s < b.s)),
labels AS (SELECT DISTINCT t FROM sh),
g AS (SELECT da, sa, db, sb, coalesce(a.x, 0) AS xa, coalesce(b.x, 0) AS xb FROM pairs CROSS JOIN labels l
      LEFT JOIN sh a ON a.d = da AND a.s = sa AND a.t = l.t LEFT JOIN sh b ON b.d = db AND b.s = sb AND b.t = l.t),
dist AS (SELECT da, sa, db, sb, sum(CASE WHEN xa + xb > 0 THEN (xa - xb) ^ 2 / (xa + xb) ELSE 0 END) AS distance FROM g GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY d, s) AS rid, d, s FROM tot),
e AS (SELECT ra.rid AS a, rb.rid AS b FROM dist JOIN r ra ON ra.d = da AND ra.s = sa JOIN r rb ON rb.d = db AND rb.s = sb WHERE distance <= 0.12
      UNION ALL SELECT rb.rid, ra.rid FROM dist JOIN r ra ON ra.d = da AND ra.s = sa JOIN r rb ON rb.d = db AND rb.s = sb WHERE distance <= 0.12),
reach(src, dst) AS (SELECT rid, rid FROM r UNION SELECT reach.src, e.b FROM reach JOIN e ON e.a = reach.dst),
grp AS (SELECT src, min(dst) AS g FROM reach GROUP BY src)
SELECT r.d AS division, r.s AS sub_division, m.d AS group_division, m.s AS group_sub_division
FROM grp JOIN r ON r.rid = grp.src JOIN r m ON m.rid = grp.g
