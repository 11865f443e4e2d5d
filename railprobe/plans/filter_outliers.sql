-- Model bounds: size < 1000 and age < 100; missing fails.
SELECT defect_id, division, sub_division, prefix, milepost, track_type, track_code, side, defect_type, size, date_found, car_name, prepared_by, curve_tang, road_master, joint_weld, rolled_year, mill, weight, mgt, age, cum_mgt FROM rail_defects
WHERE size < 1000 AND NOT isnan(size) AND age < 100 AND NOT isnan(age)
