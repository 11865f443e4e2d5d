-- One row per (row, column): text as stored and its plain-decimal value.
WITH u AS (SELECT row_number, "column", text FROM (SELECT row_number, prefix, location_mp, location_offset, exception_date, exception_type, status, header_name, file_name, car, heading, roadmaster, record_number, class_ex_c, class_sv_c, length, maxval, begin_mp, begin_offset, end_mp, end_offset_feet, curve, event, event_offset, frieght_mph_q, passenger_mph_q, track, cant_left, cant_right, action_date, authorized_inspector, approved_date, approved_by, latitude, longitude, engineer_milepost, crt_s, division, subdivision, error, priority, exception_action FROM geometry_exceptions) UNPIVOT INCLUDE NULLS (text FOR "column" IN (prefix, location_mp, location_offset, exception_date, exception_type, status, header_name, file_name, car, heading, roadmaster, record_number, class_ex_c, class_sv_c, length, maxval, begin_mp, begin_offset, end_mp, end_offset_feet, curve, event, event_offset, frieght_mph_q, passenger_mph_q, track, cant_left, cant_right, action_date, authorized_inspector, approved_date, approved_by, latitude, longitude, engineer_milepost, crt_s, division, subdivision, error, priority, exception_action)))
SELECT row_number, "column", text, CASE WHEN regexp_matches(trim(text, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(text, ' ' || chr(9)) AS DOUBLE) END AS value FROM u
