-- Super-class of each row's stripped defect code; null when unknown or without one.
SELECT r.defect_id, trim(r.defect_type, ' ' || chr(9)) AS defect_type, c.defect_group
FROM rail_defects r LEFT JOIN defect_classes c ON c.defect_type = trim(r.defect_type, ' ' || chr(9))
