-- The five least frequent stripped defect types, ties by value.
SELECT row_number() OVER (ORDER BY n, defect_type)::INT AS rank, defect_type, n FROM (
  SELECT nullif(trim(defect_type, ' ' || chr(9)), '') AS defect_type, count(*)::BIGINT AS n FROM rail_defects
  WHERE nullif(trim(defect_type, ' ' || chr(9)), '') IS NOT NULL GROUP BY 1 ORDER BY n, 1 LIMIT 5)
