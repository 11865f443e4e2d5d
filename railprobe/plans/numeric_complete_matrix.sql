-- Only wholly numeric columns, only rows complete in them.
WITH f AS (SELECT coalesce(bool_and(CASE WHEN nullif(trim(prefix, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(prefix, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_prefix, coalesce(bool_and(CASE WHEN nullif(trim(location_mp, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(location_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_location_mp, coalesce(bool_and(CASE WHEN nullif(trim(location_offset, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(location_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_location_offset, coalesce(bool_and(CASE WHEN nullif(trim(exception_date, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(exception_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_exception_date, coalesce(bool_and(CASE WHEN nullif(trim(exception_type, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(exception_type, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_exception_type, coalesce(bool_and(CASE WHEN nullif(trim(status, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(status, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_status, coalesce(bool_and(CASE WHEN nullif(trim(header_name, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(header_name, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_header_name, coalesce(bool_and(CASE WHEN nullif(trim(file_name, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(file_name, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_file_name, coalesce(bool_and(CASE WHEN nullif(trim(car, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(car, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_car, coalesce(bool_and(CASE WHEN nullif(trim(heading, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(heading, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_heading, coalesce(bool_and(CASE WHEN nullif(trim(roadmaster, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(roadmaster, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_roadmaster, coalesce(bool_and(CASE WHEN nullif(trim(record_number, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(record_number, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_record_number, coalesce(bool_and(CASE WHEN nullif(trim(class_ex_c, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(class_ex_c, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_class_ex_c, coalesce(bool_and(CASE WHEN nullif(trim(class_sv_c, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(class_sv_c, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_class_sv_c, coalesce(bool_and(CASE WHEN nullif(trim(length, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(length, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_length, coalesce(bool_and(CASE WHEN nullif(trim(maxval, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(maxval, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_maxval, coalesce(bool_and(CASE WHEN nullif(trim(begin_mp, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(begin_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_begin_mp, coalesce(bool_and(CASE WHEN nullif(trim(begin_offset, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(begin_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_begin_offset, coalesce(bool_and(CASE WHEN nullif(trim(end_mp, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(end_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_end_mp, coalesce(bool_and(CASE WHEN nullif(trim(end_offset_feet, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(end_offset_feet, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_end_offset_feet, coalesce(bool_and(CASE WHEN nullif(trim(curve, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(curve, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_curve, coalesce(bool_and(CASE WHEN nullif(trim(event, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(event, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_event, coalesce(bool_and(CASE WHEN nullif(trim(event_offset, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(event_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_event_offset, coalesce(bool_and(CASE WHEN nullif(trim(frieght_mph_q, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(frieght_mph_q, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_frieght_mph_q, coalesce(bool_and(CASE WHEN nullif(trim(passenger_mph_q, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(passenger_mph_q, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_passenger_mph_q, coalesce(bool_and(CASE WHEN nullif(trim(track, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(track, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_track, coalesce(bool_and(CASE WHEN nullif(trim(cant_left, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(cant_left, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_cant_left, coalesce(bool_and(CASE WHEN nullif(trim(cant_right, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(cant_right, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_cant_right, coalesce(bool_and(CASE WHEN nullif(trim(action_date, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(action_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_action_date, coalesce(bool_and(CASE WHEN nullif(trim(authorized_inspector, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(authorized_inspector, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_authorized_inspector, coalesce(bool_and(CASE WHEN nullif(trim(approved_date, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(approved_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_approved_date, coalesce(bool_and(CASE WHEN nullif(trim(approved_by, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(approved_by, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_approved_by, coalesce(bool_and(CASE WHEN nullif(trim(latitude, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(latitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_latitude, coalesce(bool_and(CASE WHEN nullif(trim(longitude, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(longitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_longitude, coalesce(bool_and(CASE WHEN nullif(trim(engineer_milepost, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(engineer_milepost, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_engineer_milepost, coalesce(bool_and(CASE WHEN nullif(trim(crt_s, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(crt_s, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_crt_s, coalesce(bool_and(CASE WHEN nullif(trim(division, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(division, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_division, coalesce(bool_and(CASE WHEN nullif(trim(subdivision, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(subdivision, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_subdivision, coalesce(bool_and(CASE WHEN nullif(trim(error, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(error, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_error, coalesce(bool_and(CASE WHEN nullif(trim(priority, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(priority, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_priority, coalesce(bool_and(CASE WHEN nullif(trim(exception_action, ' ' || chr(9)), '') IS NOT NULL THEN regexp_matches(trim(exception_action, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') END), true) AS f_exception_action FROM geometry_exceptions)
SELECT row_number, CASE WHEN f_prefix THEN [CASE WHEN regexp_matches(trim(prefix, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(prefix, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_location_mp THEN [CASE WHEN regexp_matches(trim(location_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(location_mp, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_location_offset THEN [CASE WHEN regexp_matches(trim(location_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(location_offset, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_exception_date THEN [CASE WHEN regexp_matches(trim(exception_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(exception_date, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_exception_type THEN [CASE WHEN regexp_matches(trim(exception_type, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(exception_type, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_status THEN [CASE WHEN regexp_matches(trim(status, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(status, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_header_name THEN [CASE WHEN regexp_matches(trim(header_name, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(header_name, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_file_name THEN [CASE WHEN regexp_matches(trim(file_name, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(file_name, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_car THEN [CASE WHEN regexp_matches(trim(car, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(car, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_heading THEN [CASE WHEN regexp_matches(trim(heading, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(heading, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_roadmaster THEN [CASE WHEN regexp_matches(trim(roadmaster, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(roadmaster, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_record_number THEN [CASE WHEN regexp_matches(trim(record_number, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(record_number, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_class_ex_c THEN [CASE WHEN regexp_matches(trim(class_ex_c, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(class_ex_c, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_class_sv_c THEN [CASE WHEN regexp_matches(trim(class_sv_c, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(class_sv_c, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_length THEN [CASE WHEN regexp_matches(trim(length, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(length, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_maxval THEN [CASE WHEN regexp_matches(trim(maxval, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(maxval, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_begin_mp THEN [CASE WHEN regexp_matches(trim(begin_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(begin_mp, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_begin_offset THEN [CASE WHEN regexp_matches(trim(begin_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(begin_offset, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_end_mp THEN [CASE WHEN regexp_matches(trim(end_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(end_mp, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_end_offset_feet THEN [CASE WHEN regexp_matches(trim(end_offset_feet, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(end_offset_feet, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_curve THEN [CASE WHEN regexp_matches(trim(curve, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(curve, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_event THEN [CASE WHEN regexp_matches(trim(event, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(event, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_event_offset THEN [CASE WHEN regexp_matches(trim(event_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(event_offset, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_frieght_mph_q THEN [CASE WHEN regexp_matches(trim(frieght_mph_q, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(frieght_mph_q, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_passenger_mph_q THEN [CASE WHEN regexp_matches(trim(passenger_mph_q, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(passenger_mph_q, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_track THEN [CASE WHEN regexp_matches(trim(track, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(track, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_cant_left THEN [CASE WHEN regexp_matches(trim(cant_left, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(cant_left, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_cant_right THEN [CASE WHEN regexp_matches(trim(cant_right, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(cant_right, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_action_date THEN [CASE WHEN regexp_matches(trim(action_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(action_date, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_authorized_inspector THEN [CASE WHEN regexp_matches(trim(authorized_inspector, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(authorized_inspector, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_approved_date THEN [CASE WHEN regexp_matches(trim(approved_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(approved_date, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_approved_by THEN [CASE WHEN regexp_matches(trim(approved_by, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(approved_by, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_latitude THEN [CASE WHEN regexp_matches(trim(latitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_longitude THEN [CASE WHEN regexp_matches(trim(longitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_engineer_milepost THEN [CASE WHEN regexp_matches(trim(engineer_milepost, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(engineer_milepost, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_crt_s THEN [CASE WHEN regexp_matches(trim(crt_s, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(crt_s, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_division THEN [CASE WHEN regexp_matches(trim(division, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(division, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_subdivision THEN [CASE WHEN regexp_matches(trim(subdivision, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(subdivision, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_error THEN [CASE WHEN regexp_matches(trim(error, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(error, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_priority THEN [CASE WHEN regexp_matches(trim(priority, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(priority, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END || CASE WHEN f_exception_action THEN [CASE WHEN regexp_matches(trim(exception_action, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(exception_action, ' ' || chr(9)) AS DOUBLE) END] ELSE []::DOUBLE[] END AS values
FROM geometry_exceptions, f
WHERE (NOT f_prefix OR nullif(trim(prefix, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_location_mp OR nullif(trim(location_mp, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_location_offset OR nullif(trim(location_offset, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_exception_date OR nullif(trim(exception_date, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_exception_type OR nullif(trim(exception_type, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_status OR nullif(trim(status, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_header_name OR nullif(trim(header_name, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_file_name OR nullif(trim(file_name, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_car OR nullif(trim(car, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_heading OR nullif(trim(heading, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_roadmaster OR nullif(trim(roadmaster, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_record_number OR nullif(trim(record_number, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_class_ex_c OR nullif(trim(class_ex_c, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_class_sv_c OR nullif(trim(class_sv_c, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_length OR nullif(trim(length, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_maxval OR nullif(trim(maxval, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_begin_mp OR nullif(trim(begin_mp, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_begin_offset OR nullif(trim(begin_offset, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_end_mp OR nullif(trim(end_mp, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_end_offset_feet OR nullif(trim(end_offset_feet, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_curve OR nullif(trim(curve, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_event OR nullif(trim(event, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_event_offset OR nullif(trim(event_offset, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_frieght_mph_q OR nullif(trim(frieght_mph_q, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_passenger_mph_q OR nullif(trim(passenger_mph_q, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_track OR nullif(trim(track, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_cant_left OR nullif(trim(cant_left, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_cant_right OR nullif(trim(cant_right, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_action_date OR nullif(trim(action_date, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_authorized_inspector OR nullif(trim(authorized_inspector, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_approved_date OR nullif(trim(approved_date, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_approved_by OR nullif(trim(approved_by, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_latitude OR nullif(trim(latitude, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_longitude OR nullif(trim(longitude, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_engineer_milepost OR nullif(trim(engineer_milepost, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_crt_s OR nullif(trim(crt_s, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_division OR nullif(trim(division, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_subdivision OR nullif(trim(subdivision, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_error OR nullif(trim(error, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_priority OR nullif(trim(priority, ' ' || chr(9)), '') IS NOT NULL) AND (NOT f_exception_action OR nullif(trim(exception_action, ' ' || chr(9)), '') IS NOT NULL)
