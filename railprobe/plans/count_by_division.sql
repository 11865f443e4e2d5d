-- Rows per stripped division.
SELECT nullif(trim(division, ' ' || chr(9)), '') AS division, count(*)::BIGINT AS n FROM rail_defects GROUP BY 1
