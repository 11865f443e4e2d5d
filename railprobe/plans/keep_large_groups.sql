-- Rows of (division, sub_division) groups with at least 700 rows.
WITH g AS (SELECT nullif(trim(division, ' ' || chr(9)), '') AS d, nullif(trim(sub_division, ' ' || chr(9)), '') AS s FROM rail_defects GROUP BY 1, 2 HAVING count(*) >= 700)
SELECT defect_id, division, sub_division, prefix, milepost, track_type, track_code, side, defect_type, size, date_found, car_name, prepared_by, curve_tang, road_master, joint_weld, rolled_year, mill, weight, mgt, age, cum_mgt FROM rail_defects r
WHERE EXISTS (SELECT 1 FROM g WHERE g.d = nullif(trim(r.division, ' ' || chr(9)), '') AND g.s = nullif(trim(r.sub_division, ' ' || chr(9)), ''))
