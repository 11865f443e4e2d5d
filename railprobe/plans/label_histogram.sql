-- Rows per stripped defect_type, null kept.
SELECT nullif(trim(defect_type, ' ' || chr(9)), '') AS defect_type, count(*)::BIGINT AS n FROM rail_defects GROUP BY 1
