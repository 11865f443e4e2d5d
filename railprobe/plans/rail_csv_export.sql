-- The table numbered 0, 1, 2 ... in defect_id order.
SELECT (row_number() OVER (ORDER BY defect_id) - 1)::BIGINT AS row_number, defect_id, division, sub_division, prefix, milepost, track_type, track_code, side, defect_type, size, date_found, car_name, prepared_by, curve_tang, road_master, joint_weld, rolled_year, mill, weight, mgt, age, cum_mgt FROM rail_defects
