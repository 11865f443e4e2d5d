-- Exact five-nearest vote (ties in distance to the smaller id, in the vote to the smaller label), by brute force.
WITH p AS (SELECT defect_id, nullif(trim(defect_type, ' ' || chr(9)), '') AS t, CASE WHEN isnan(size) THEN NULL ELSE size END AS size, CASE WHEN isnan(mgt) THEN NULL ELSE mgt END AS mgt, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM rail_defects),
k AS (SELECT *, (('0x' || substr(md5('42:' || CAST(defect_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 30 AS is_test
      FROM p WHERE t IS NOT NULL AND size IS NOT NULL AND mgt IS NOT NULL AND age IS NOT NULL AND size < 1000 AND age < 100),
te AS (SELECT row_number() OVER () AS rid, * FROM k WHERE is_test),
tr AS (SELECT * FROM k WHERE NOT is_test),
pairs AS (SELECT te.rid, tr.t, sqrt((te.size - tr.size) * (te.size - tr.size) + (te.mgt - tr.mgt) * (te.mgt - tr.mgt) + (te.age - tr.age) * (te.age - tr.age)) AS dist, tr.defect_id AS nid FROM te CROSS JOIN tr),
near AS (SELECT rid, t FROM pairs QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dist, nid) <= 5),
votes AS (SELECT rid, t, count(*) AS n FROM near GROUP BY rid, t),
best AS (SELECT rid, t FROM votes QUALIFY row_number() OVER (PARTITION BY rid ORDER BY n DESC, t) = 1)
SELECT te.defect_id, te.t AS defect_type, best.t AS prediction FROM te JOIN best ON best.rid = te.rid
