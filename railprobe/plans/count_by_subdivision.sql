-- Rows per stripped (division, sub_division).
SELECT nullif(trim(division, ' ' || chr(9)), '') AS division, nullif(trim(sub_division, ' ' || chr(9)), '') AS sub_division, count(*)::BIGINT AS n FROM rail_defects GROUP BY 1, 2
