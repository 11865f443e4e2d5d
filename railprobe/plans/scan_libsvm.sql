-- The exported lines read back: label and seven features, absent ones 0.
WITH l AS (SELECT t, (row_number() OVER (ORDER BY t) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(defect_type, ' ' || chr(9)), '') AS t FROM rail_defects WHERE nullif(trim(defect_type, ' ' || chr(9)), '') IS NOT NULL)),
r AS (SELECT r.*, l.code FROM rail_defects r JOIN l ON l.t = nullif(trim(r.defect_type, ' ' || chr(9)), ''))
SELECT code AS label, [CASE WHEN size IS NULL OR isnan(size) THEN 0.0 ELSE size END, CASE WHEN weight IS NULL OR isnan(weight) THEN 0.0 ELSE weight END, CASE WHEN mgt IS NULL OR isnan(mgt) THEN 0.0 ELSE mgt END, CASE WHEN age IS NULL OR isnan(age) THEN 0.0 ELSE age END, CASE WHEN rolled_year IS NULL OR isnan(rolled_year) THEN 0.0 ELSE rolled_year END, CASE WHEN cum_mgt IS NULL OR isnan(cum_mgt) THEN 0.0 ELSE cum_mgt END, CASE WHEN milepost IS NULL OR isnan(milepost) THEN 0.0 ELSE milepost END] AS features FROM r
