-- Rows by rolled year (after 1940) and track type, zero-filled over all track types.
WITH c AS (SELECT CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END AS rolled_year, nullif(trim(track_type, ' ' || chr(9)), '') AS track_type FROM rail_defects),
types AS (SELECT DISTINCT track_type FROM c WHERE track_type IS NOT NULL),
years AS (SELECT DISTINCT rolled_year FROM c WHERE rolled_year IS NOT NULL AND rolled_year > 1940),
n AS (SELECT rolled_year, track_type, count(*) AS n FROM c WHERE rolled_year > 1940 AND track_type IS NOT NULL GROUP BY ALL)
SELECT y.rolled_year, t.track_type, coalesce(n.n, 0)::BIGINT AS n
FROM years y CROSS JOIN types t LEFT JOIN n ON n.rolled_year = y.rolled_year AND n.track_type = t.track_type
