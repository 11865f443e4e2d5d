-- The plain-decimal cells of each row, in column order.
SELECT row_number, list_filter([CASE WHEN regexp_matches(trim(prefix, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(prefix, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(location_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(location_mp, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(location_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(location_offset, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(exception_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(exception_date, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(exception_type, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(exception_type, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(status, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(status, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(header_name, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(header_name, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(file_name, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(file_name, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(car, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(car, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(heading, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(heading, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(roadmaster, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(roadmaster, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(record_number, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(record_number, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(class_ex_c, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(class_ex_c, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(class_sv_c, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(class_sv_c, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(length, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(length, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(maxval, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(maxval, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(begin_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(begin_mp, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(begin_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(begin_offset, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(end_mp, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(end_mp, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(end_offset_feet, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(end_offset_feet, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(curve, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(curve, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(event, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(event, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(event_offset, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(event_offset, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(frieght_mph_q, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(frieght_mph_q, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(passenger_mph_q, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(passenger_mph_q, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(track, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(track, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(cant_left, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(cant_left, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(cant_right, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(cant_right, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(action_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(action_date, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(authorized_inspector, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(authorized_inspector, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(approved_date, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(approved_date, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(approved_by, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(approved_by, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(latitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(longitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(engineer_milepost, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(engineer_milepost, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(crt_s, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(crt_s, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(division, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(division, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(subdivision, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(subdivision, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(error, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(error, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(priority, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(priority, ' ' || chr(9)) AS DOUBLE) END, CASE WHEN regexp_matches(trim(exception_action, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(exception_action, ' ' || chr(9)) AS DOUBLE) END], lambda x: x IS NOT NULL) AS values
FROM geometry_exceptions
