-- Final running count per stripped defect type, null included.
SELECT nullif(trim(defect_type, ' ' || chr(9)), '') AS defect_type, count(*)::BIGINT AS n FROM rail_defects GROUP BY 1
