-- Rows, rows with no missing cell, and the fraction kept.
SELECT count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE NOT (defect_id IS NULL OR (division IS NULL OR trim(division, ' ' || chr(9)) = '') OR (sub_division IS NULL OR trim(sub_division, ' ' || chr(9)) = '') OR (prefix IS NULL OR trim(prefix, ' ' || chr(9)) = '') OR (milepost IS NULL OR isnan(milepost)) OR (track_type IS NULL OR trim(track_type, ' ' || chr(9)) = '') OR (track_code IS NULL OR trim(track_code, ' ' || chr(9)) = '') OR (side IS NULL OR trim(side, ' ' || chr(9)) = '') OR (defect_type IS NULL OR trim(defect_type, ' ' || chr(9)) = '') OR (size IS NULL OR isnan(size)) OR (date_found IS NULL OR trim(date_found, ' ' || chr(9)) = '') OR (car_name IS NULL OR trim(car_name, ' ' || chr(9)) = '') OR (prepared_by IS NULL OR trim(prepared_by, ' ' || chr(9)) = '') OR (curve_tang IS NULL OR trim(curve_tang, ' ' || chr(9)) = '') OR (road_master IS NULL OR trim(road_master, ' ' || chr(9)) = '') OR (joint_weld IS NULL OR trim(joint_weld, ' ' || chr(9)) = '') OR (rolled_year IS NULL OR isnan(rolled_year)) OR (mill IS NULL OR trim(mill, ' ' || chr(9)) = '') OR (weight IS NULL OR isnan(weight)) OR (mgt IS NULL OR isnan(mgt)) OR (age IS NULL OR isnan(age)) OR (cum_mgt IS NULL OR isnan(cum_mgt))))::BIGINT AS complete,
  (count(*) FILTER (WHERE NOT (defect_id IS NULL OR (division IS NULL OR trim(division, ' ' || chr(9)) = '') OR (sub_division IS NULL OR trim(sub_division, ' ' || chr(9)) = '') OR (prefix IS NULL OR trim(prefix, ' ' || chr(9)) = '') OR (milepost IS NULL OR isnan(milepost)) OR (track_type IS NULL OR trim(track_type, ' ' || chr(9)) = '') OR (track_code IS NULL OR trim(track_code, ' ' || chr(9)) = '') OR (side IS NULL OR trim(side, ' ' || chr(9)) = '') OR (defect_type IS NULL OR trim(defect_type, ' ' || chr(9)) = '') OR (size IS NULL OR isnan(size)) OR (date_found IS NULL OR trim(date_found, ' ' || chr(9)) = '') OR (car_name IS NULL OR trim(car_name, ' ' || chr(9)) = '') OR (prepared_by IS NULL OR trim(prepared_by, ' ' || chr(9)) = '') OR (curve_tang IS NULL OR trim(curve_tang, ' ' || chr(9)) = '') OR (road_master IS NULL OR trim(road_master, ' ' || chr(9)) = '') OR (joint_weld IS NULL OR trim(joint_weld, ' ' || chr(9)) = '') OR (rolled_year IS NULL OR isnan(rolled_year)) OR (mill IS NULL OR trim(mill, ' ' || chr(9)) = '') OR (weight IS NULL OR isnan(weight)) OR (mgt IS NULL OR isnan(mgt)) OR (age IS NULL OR isnan(age)) OR (cum_mgt IS NULL OR isnan(cum_mgt)))))::DOUBLE / nullif(count(*), 0) AS fraction
FROM rail_defects
