-- Bounding box of the points.
WITH p AS (SELECT * FROM (SELECT row_number, nullif(trim(exception_type, ' ' || chr(9)), '') AS type, CASE WHEN regexp_matches(trim(latitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END AS lat, -(CASE WHEN regexp_matches(trim(longitude, ' ' || chr(9)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END) AS lon FROM geometry_exceptions) WHERE type IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon FROM p
