-- True by predicted counts of the majority rule over the listed codes, zero-filled, with row shares.
WITH f AS (SELECT nullif(trim(defect_type, ' ' || chr(9)), '') AS t, nullif(trim(division, ' ' || chr(9)), '') AS d, nullif(trim(sub_division, ' ' || chr(9)), '') AS s FROM rail_defects WHERE nullif(trim(defect_type, ' ' || chr(9)), '') IS NOT NULL),
cnt AS (SELECT s, t, count(*) AS n FROM f GROUP BY s, t),
best AS (SELECT s, t FROM (SELECT s, t, row_number() OVER (PARTITION BY s ORDER BY n DESC, t) AS rn FROM cnt) WHERE rn = 1),
p AS (SELECT f.d, f.s, f.t, best.t AS prediction FROM f JOIN best ON best.s IS NOT DISTINCT FROM f.s),
labels AS (SELECT defect_type AS l FROM defect_classes WHERE defect_type <> 'UNK'),
n AS (SELECT t, prediction, count(*) AS n FROM p WHERE t IN (SELECT l FROM labels) AND prediction IN (SELECT l FROM labels) GROUP BY ALL),
g AS (SELECT a.l AS actual, b.l AS predicted, coalesce(n.n, 0)::BIGINT AS n FROM labels a CROSS JOIN labels b
      LEFT JOIN n ON n.t = a.l AND n.prediction = b.l)
SELECT actual, predicted, n, n::DOUBLE / nullif(sum(n) OVER (PARTITION BY actual), 0) AS share FROM g
