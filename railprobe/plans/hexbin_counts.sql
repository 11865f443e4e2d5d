-- Hexagonal bins of size against mgt, grid 25 (ny = 14).
WITH p AS (SELECT size AS x, mgt AS y FROM rail_defects WHERE size IS NOT NULL AND NOT isnan(size) AND mgt IS NOT NULL AND NOT isnan(mgt)),
r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
s AS (SELECT CASE WHEN r.x1 > r.x0 THEN (x - r.x0) / (r.x1 - r.x0) * 25 ELSE 0 END AS u,
             CASE WHEN r.y1 > r.y0 THEN (y - r.y0) / (r.y1 - r.y0) * 14 ELSE 0 END AS v FROM p, r),
d AS (SELECT floor(u + 0.5) AS ax, floor(v + 0.5) AS ay, floor(u) + 0.5 AS bx, floor(v) + 0.5 AS by_, u, v FROM s),
e AS (SELECT CASE WHEN (u - ax) ^ 2 + 3 * (v - ay) ^ 2 < (u - bx) ^ 2 + 3 * (v - by_) ^ 2 THEN ax ELSE bx END::DOUBLE AS cx,
             CASE WHEN (u - ax) ^ 2 + 3 * (v - ay) ^ 2 < (u - bx) ^ 2 + 3 * (v - by_) ^ 2 THEN ay ELSE by_ END::DOUBLE AS cy FROM d)
SELECT cx, cy, count(*)::BIGINT AS n FROM e GROUP BY cx, cy
