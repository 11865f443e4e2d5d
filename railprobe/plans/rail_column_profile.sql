-- Distinct count and missing share of every rail defect column.
WITH t AS (SELECT defect_id::VARCHAR AS defect_id, division::VARCHAR AS division, sub_division::VARCHAR AS sub_division, prefix::VARCHAR AS prefix, milepost::VARCHAR AS milepost, track_type::VARCHAR AS track_type, track_code::VARCHAR AS track_code, side::VARCHAR AS side, defect_type::VARCHAR AS defect_type, size::VARCHAR AS size, date_found::VARCHAR AS date_found, car_name::VARCHAR AS car_name, prepared_by::VARCHAR AS prepared_by, road_master::VARCHAR AS road_master, curve_tang::VARCHAR AS curve_tang, joint_weld::VARCHAR AS joint_weld, rolled_year::VARCHAR AS rolled_year, weight::VARCHAR AS weight, mill::VARCHAR AS mill, mgt::VARCHAR AS mgt, age::VARCHAR AS age, cum_mgt::VARCHAR AS cum_mgt FROM rail_defects),
u AS (SELECT "column", nullif(nullif(trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), 'nan') AS v FROM t UNPIVOT INCLUDE NULLS (text FOR "column" IN (defect_id, division, sub_division, prefix, milepost, track_type, track_code, side, defect_type, size, date_found, car_name, prepared_by, road_master, curve_tang, joint_weld, rolled_year, weight, mill, mgt, age, cum_mgt)))
SELECT "column", count(DISTINCT v) + max((v IS NULL)::INT) AS "distinct", (200 * count_if(v IS NULL) + count(*)) // (2 * count(*)) / 100.0::DOUBLE AS missing_fraction FROM u GROUP BY "column"
