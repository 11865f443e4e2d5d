-- 1 when the stripped defect_type is TDD, else 0.
SELECT defect_id, (coalesce(trim(defect_type, ' ' || chr(9)) = 'TDD', false))::INT AS label FROM rail_defects
