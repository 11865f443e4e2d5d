-- (x - min) / (max - min) per column; null when missing or constant.
WITH r AS (SELECT min(CASE WHEN isnan(size) THEN NULL ELSE size END) AS lo_size, max(CASE WHEN isnan(size) THEN NULL ELSE size END) AS hi_size, min(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS lo_weight, max(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS hi_weight, min(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS lo_mgt, max(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS hi_mgt, min(CASE WHEN isnan(age) THEN NULL ELSE age END) AS lo_age, max(CASE WHEN isnan(age) THEN NULL ELSE age END) AS hi_age FROM rail_defects)
SELECT defect_id, CASE WHEN hi_size = lo_size OR isnan(size) THEN NULL ELSE (size - lo_size) / (hi_size - lo_size) END AS size, CASE WHEN hi_weight = lo_weight OR isnan(weight) THEN NULL ELSE (weight - lo_weight) / (hi_weight - lo_weight) END AS weight, CASE WHEN hi_mgt = lo_mgt OR isnan(mgt) THEN NULL ELSE (mgt - lo_mgt) / (hi_mgt - lo_mgt) END AS mgt, CASE WHEN hi_age = lo_age OR isnan(age) THEN NULL ELSE (age - lo_age) / (hi_age - lo_age) END AS age
FROM rail_defects, r
