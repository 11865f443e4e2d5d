-- Every cell stripped of spaces and tabs, without the row number.
SELECT trim(prefix, ' ' || chr(9)) AS prefix,
  trim(location_mp, ' ' || chr(9)) AS location_mp,
  trim(location_offset, ' ' || chr(9)) AS location_offset,
  trim(exception_date, ' ' || chr(9)) AS exception_date,
  trim(exception_type, ' ' || chr(9)) AS exception_type,
  trim(status, ' ' || chr(9)) AS status,
  trim(header_name, ' ' || chr(9)) AS header_name,
  trim(file_name, ' ' || chr(9)) AS file_name,
  trim(car, ' ' || chr(9)) AS car,
  trim(heading, ' ' || chr(9)) AS heading,
  trim(roadmaster, ' ' || chr(9)) AS roadmaster,
  trim(record_number, ' ' || chr(9)) AS record_number,
  trim(class_ex_c, ' ' || chr(9)) AS class_ex_c,
  trim(class_sv_c, ' ' || chr(9)) AS class_sv_c,
  trim(length, ' ' || chr(9)) AS length,
  trim(maxval, ' ' || chr(9)) AS maxval,
  trim(begin_mp, ' ' || chr(9)) AS begin_mp,
  trim(begin_offset, ' ' || chr(9)) AS begin_offset,
  trim(end_mp, ' ' || chr(9)) AS end_mp,
  trim(end_offset_feet, ' ' || chr(9)) AS end_offset_feet,
  trim(curve, ' ' || chr(9)) AS curve,
  trim(event, ' ' || chr(9)) AS event,
  trim(event_offset, ' ' || chr(9)) AS event_offset,
  trim(frieght_mph_q, ' ' || chr(9)) AS frieght_mph_q,
  trim(passenger_mph_q, ' ' || chr(9)) AS passenger_mph_q,
  trim(track, ' ' || chr(9)) AS track,
  trim(cant_left, ' ' || chr(9)) AS cant_left,
  trim(cant_right, ' ' || chr(9)) AS cant_right,
  trim(action_date, ' ' || chr(9)) AS action_date,
  trim(authorized_inspector, ' ' || chr(9)) AS authorized_inspector,
  trim(approved_date, ' ' || chr(9)) AS approved_date,
  trim(approved_by, ' ' || chr(9)) AS approved_by,
  trim(latitude, ' ' || chr(9)) AS latitude,
  trim(longitude, ' ' || chr(9)) AS longitude,
  trim(engineer_milepost, ' ' || chr(9)) AS engineer_milepost,
  trim(crt_s, ' ' || chr(9)) AS crt_s,
  trim(division, ' ' || chr(9)) AS division,
  trim(subdivision, ' ' || chr(9)) AS subdivision,
  trim(error, ' ' || chr(9)) AS error,
  trim(priority, ' ' || chr(9)) AS priority,
  trim(exception_action, ' ' || chr(9)) AS exception_action
FROM geometry_exceptions
