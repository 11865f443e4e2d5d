-- Label counts over all rows, complete rows (joint_weld ignored) and the busiest region.
WITH c AS (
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
), busiest AS (
  SELECT division, sub_division FROM c
  WHERE division IS NOT NULL AND sub_division IS NOT NULL
  GROUP BY division, sub_division
  ORDER BY count(*) DESC, division, sub_division LIMIT 1
)
SELECT defect_type,
  count(*)::BIGINT AS n_all,
  count(*) FILTER (WHERE defect_id IS NOT NULL AND division IS NOT NULL AND sub_division IS NOT NULL AND prefix IS NOT NULL AND milepost IS NOT NULL AND track_type IS NOT NULL AND track_code IS NOT NULL AND side IS NOT NULL AND defect_type IS NOT NULL AND size IS NOT NULL AND date_found IS NOT NULL AND car_name IS NOT NULL AND prepared_by IS NOT NULL AND curve_tang IS NOT NULL AND road_master IS NOT NULL AND rolled_year IS NOT NULL AND mill IS NOT NULL AND weight IS NOT NULL AND mgt IS NOT NULL AND age IS NOT NULL AND cum_mgt IS NOT NULL)::BIGINT AS n_complete,
  count(*) FILTER (WHERE division = (SELECT division FROM busiest) AND sub_division = (SELECT sub_division FROM busiest))::BIGINT AS n_subdivision
FROM c GROUP BY defect_type
