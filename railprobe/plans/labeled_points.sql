-- Label code and feature codes of complete rows, codes among kept rows.
WITH k AS (SELECT * FROM (SELECT row_number, nullif(trim(exception_type, ' ' || chr(9)), '') AS exception_type, nullif(trim(curve, ' ' || chr(9)), '') AS curve, nullif(trim(event, ' ' || chr(9)), '') AS event, nullif(trim(frieght_mph_q, ' ' || chr(9)), '') AS frieght_mph_q, nullif(trim(track, ' ' || chr(9)), '') AS track FROM geometry_exceptions) WHERE exception_type IS NOT NULL AND curve IS NOT NULL AND event IS NOT NULL AND frieght_mph_q IS NOT NULL AND track IS NOT NULL),
d_exception_type AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT exception_type AS v FROM k)),
d_curve AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT curve AS v FROM k)),
d_event AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT event AS v FROM k)),
d_frieght_mph_q AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT frieght_mph_q AS v FROM k)),
d_track AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS code FROM (SELECT DISTINCT track AS v FROM k))
SELECT k.row_number, d_exception_type.code AS label, [d_curve.code, d_event.code, d_frieght_mph_q.code, d_track.code] AS features
FROM k JOIN d_exception_type ON d_exception_type.v = k.exception_type JOIN d_curve ON d_curve.v = k.curve JOIN d_event ON d_event.v = k.event JOIN d_frieght_mph_q ON d_frieght_mph_q.v = k.frieght_mph_q JOIN d_track ON d_track.v = k.track
