-- Rows by age and defect type for the five most common types, every age kept, zero-filled.
WITH c AS (SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS age, nullif(trim(defect_type, ' ' || chr(9)), '') AS defect_type FROM rail_defects),
top AS (SELECT defect_type FROM c WHERE defect_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
ages AS (SELECT DISTINCT age FROM c WHERE age IS NOT NULL),
n AS (SELECT age, defect_type, count(*) AS n FROM c WHERE age IS NOT NULL GROUP BY ALL)
SELECT a.age, t.defect_type, coalesce(n.n, 0)::BIGINT AS n
FROM ages a CROSS JOIN top t LEFT JOIN n ON n.age = a.age AND n.defect_type = t.defect_type
