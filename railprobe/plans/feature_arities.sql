-- Distinct values per feature among complete rows.
WITH k AS (SELECT * FROM (SELECT row_number, nullif(trim(exception_type, ' ' || chr(9)), '') AS exception_type, nullif(trim(curve, ' ' || chr(9)), '') AS curve, nullif(trim(event, ' ' || chr(9)), '') AS event, nullif(trim(frieght_mph_q, ' ' || chr(9)), '') AS frieght_mph_q, nullif(trim(track, ' ' || chr(9)), '') AS track FROM geometry_exceptions) WHERE exception_type IS NOT NULL AND curve IS NOT NULL AND event IS NOT NULL AND frieght_mph_q IS NOT NULL AND track IS NOT NULL)
SELECT 'curve' AS feature, 0::INT AS position, count(DISTINCT curve)::BIGINT AS arity FROM k
UNION ALL
SELECT 'event' AS feature, 1::INT AS position, count(DISTINCT event)::BIGINT AS arity FROM k
UNION ALL
SELECT 'frieght_mph_q' AS feature, 2::INT AS position, count(DISTINCT frieght_mph_q)::BIGINT AS arity FROM k
UNION ALL
SELECT 'track' AS feature, 3::INT AS position, count(DISTINCT track)::BIGINT AS arity FROM k
