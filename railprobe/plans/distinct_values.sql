-- Distinct stripped divisions and their number.
WITH v AS (SELECT DISTINCT nullif(trim(division, ' ' || chr(9)), '') AS value FROM rail_defects)
SELECT value, (SELECT count(*) FROM v WHERE value IS NOT NULL)::BIGINT AS n_values FROM v WHERE value IS NOT NULL
