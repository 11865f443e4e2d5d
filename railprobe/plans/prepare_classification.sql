-- Cleaned rows with first-seen codes, complete in label, numbers and two codes, within model bounds.
WITH d_side AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(side, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(side, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
d_joint_weld AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(joint_weld, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(joint_weld, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
d_track_type AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(track_type, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(track_type, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
d_curve_tang AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(curve_tang, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(curve_tang, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
c AS (
SELECT
  defect_id,
  nullif(trim(division, ' ' || chr(9)), '') AS division,
  nullif(trim(sub_division, ' ' || chr(9)), '') AS sub_division,
  nullif(trim(prefix, ' ' || chr(9)), '') AS prefix,
  CASE WHEN isnan(milepost) THEN NULL ELSE milepost END AS milepost,
  nullif(trim(track_type, ' ' || chr(9)), '') AS track_type,
  nullif(trim(track_code, ' ' || chr(9)), '') AS track_code,
  nullif(trim(side, ' ' || chr(9)), '') AS side,
  nullif(trim(defect_type, ' ' || chr(9)), '') AS defect_type,
  CASE WHEN isnan(size) THEN NULL ELSE size END AS size,
  nullif(trim(date_found, ' ' || chr(9)), '') AS date_found,
  nullif(trim(car_name, ' ' || chr(9)), '') AS car_name,
  nullif(trim(prepared_by, ' ' || chr(9)), '') AS prepared_by,
  nullif(trim(curve_tang, ' ' || chr(9)), '') AS curve_tang,
  nullif(trim(road_master, ' ' || chr(9)), '') AS road_master,
  nullif(trim(joint_weld, ' ' || chr(9)), '') AS joint_weld,
  CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END AS rolled_year,
  nullif(trim(mill, ' ' || chr(9)), '') AS mill,
  CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
  CASE WHEN isnan(mgt) THEN NULL ELSE mgt END AS mgt,
  CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
  CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END AS cum_mgt
FROM rail_defects
)
SELECT c.defect_id, c.defect_type, c.size, c.weight, c.mgt, c.age, d_side.code AS side, d_joint_weld.code AS joint_weld, d_track_type.code AS track_type, d_curve_tang.code AS curve_tang
FROM c LEFT JOIN d_side ON d_side.v = c.side LEFT JOIN d_joint_weld ON d_joint_weld.v = c.joint_weld LEFT JOIN d_track_type ON d_track_type.v = c.track_type LEFT JOIN d_curve_tang ON d_curve_tang.v = c.curve_tang
WHERE c.defect_type IS NOT NULL AND c.size IS NOT NULL AND c.weight IS NOT NULL AND c.mgt IS NOT NULL AND c.age IS NOT NULL
  AND d_track_type.code IS NOT NULL AND d_curve_tang.code IS NOT NULL AND c.size < 1000 AND c.age < 100
