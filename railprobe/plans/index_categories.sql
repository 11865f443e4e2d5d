-- Dense code-point-order codes for five category columns.
WITH d_curve AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(curve, ' ' || chr(9)), '') AS v FROM geometry_exceptions WHERE nullif(trim(curve, ' ' || chr(9)), '') IS NOT NULL)),
d_event AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(event, ' ' || chr(9)), '') AS v FROM geometry_exceptions WHERE nullif(trim(event, ' ' || chr(9)), '') IS NOT NULL)),
d_frieght_mph_q AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(frieght_mph_q, ' ' || chr(9)), '') AS v FROM geometry_exceptions WHERE nullif(trim(frieght_mph_q, ' ' || chr(9)), '') IS NOT NULL)),
d_track AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(track, ' ' || chr(9)), '') AS v FROM geometry_exceptions WHERE nullif(trim(track, ' ' || chr(9)), '') IS NOT NULL)),
d_exception_type AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(exception_type, ' ' || chr(9)), '') AS v FROM geometry_exceptions WHERE nullif(trim(exception_type, ' ' || chr(9)), '') IS NOT NULL))
SELECT g.row_number, d_curve.code AS curve, d_event.code AS event, d_frieght_mph_q.code AS frieght_mph_q, d_track.code AS track, d_exception_type.code AS exception_type
FROM geometry_exceptions g LEFT JOIN d_curve ON d_curve.v = nullif(trim(g.curve, ' ' || chr(9)), '') LEFT JOIN d_event ON d_event.v = nullif(trim(g.event, ' ' || chr(9)), '') LEFT JOIN d_frieght_mph_q ON d_frieght_mph_q.v = nullif(trim(g.frieght_mph_q, ' ' || chr(9)), '') LEFT JOIN d_track ON d_track.v = nullif(trim(g.track, ' ' || chr(9)), '') LEFT JOIN d_exception_type ON d_exception_type.v = nullif(trim(g.exception_type, ' ' || chr(9)), '')
