-- 500 equal-width bins of rolled_year over its own range, empty bins included.
WITH x AS (SELECT rolled_year AS x FROM rail_defects WHERE rolled_year IS NOT NULL AND NOT isnan(rolled_year)),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((x - r.lo) * 500 / (r.hi - r.lo)), 499)::INT END AS bin FROM x, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT s.bin::INT AS bin, r.lo + s.bin * (r.hi - r.lo) / 500 AS lower, r.lo + s.bin * (r.hi - r.lo) / 500 + (r.hi - r.lo) / 500 AS upper, coalesce(c.n, 0)::BIGINT AS n
FROM range(0, 500) s(bin) CROSS JOIN r LEFT JOIN c ON c.bin = s.bin
