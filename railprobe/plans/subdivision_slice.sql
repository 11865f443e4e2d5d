-- Rows of the division and subdivision of the most frequent stripped sub_division.
WITH top_sub AS (
  SELECT trim(sub_division, ' ' || chr(9)) AS s FROM rail_defects
  WHERE nullif(trim(sub_division, ' ' || chr(9)), '') IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), top_div AS (
  SELECT trim(division, ' ' || chr(9)) AS d FROM rail_defects
  WHERE trim(sub_division, ' ' || chr(9)) = (SELECT s FROM top_sub) AND nullif(trim(division, ' ' || chr(9)), '') IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT defect_id, division, sub_division, prefix, milepost, track_type, track_code, side, defect_type, size, date_found, car_name, prepared_by, curve_tang, road_master, joint_weld, rolled_year, mill, weight, mgt, age, cum_mgt FROM rail_defects
WHERE trim(division, ' ' || chr(9)) = (SELECT d FROM top_div) AND trim(sub_division, ' ' || chr(9)) = (SELECT s FROM top_sub)
