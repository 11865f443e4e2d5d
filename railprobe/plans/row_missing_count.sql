-- Missing (null or blank) cells per row.
SELECT row_number, (CASE WHEN nullif(trim(prefix, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(location_mp, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(location_offset, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(exception_date, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(exception_type, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(status, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(header_name, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(file_name, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(car, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(heading, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(roadmaster, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(record_number, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(class_ex_c, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(class_sv_c, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(length, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(maxval, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(begin_mp, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(begin_offset, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(end_mp, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(end_offset_feet, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(curve, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(event, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(event_offset, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(frieght_mph_q, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(passenger_mph_q, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(track, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(cant_left, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(cant_right, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(action_date, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(authorized_inspector, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(approved_date, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(approved_by, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(latitude, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(longitude, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(engineer_milepost, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(crt_s, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(division, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(subdivision, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(error, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(priority, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END + CASE WHEN nullif(trim(exception_action, ' ' || chr(9)), '') IS NULL THEN 1 ELSE 0 END)::INT AS missing
FROM geometry_exceptions
