-- Category codes by first appearance (smallest defect_id, ties by value).
WITH d_side AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(side, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(side, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
d_joint_weld AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(joint_weld, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(joint_weld, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
d_track_type AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(track_type, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(track_type, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1)),
d_curve_tang AS (SELECT v, (row_number() OVER (ORDER BY first_id, v) - 1)::INT AS code FROM (
  SELECT nullif(trim(curve_tang, ' ' || chr(9)), '') AS v, min(defect_id) AS first_id FROM rail_defects WHERE nullif(trim(curve_tang, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1))
SELECT r.defect_id, d_side.code AS side, d_joint_weld.code AS joint_weld, d_track_type.code AS track_type, d_curve_tang.code AS curve_tang
FROM rail_defects r
LEFT JOIN d_side ON d_side.v = nullif(trim(r.side, ' ' || chr(9)), '')
LEFT JOIN d_joint_weld ON d_joint_weld.v = nullif(trim(r.joint_weld, ' ' || chr(9)), '')
LEFT JOIN d_track_type ON d_track_type.v = nullif(trim(r.track_type, ' ' || chr(9)), '')
LEFT JOIN d_curve_tang ON d_curve_tang.v = nullif(trim(r.curve_tang, ' ' || chr(9)), '')
