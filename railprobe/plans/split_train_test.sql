-- Held out when md5('42:<id>') first eight hex digits % 100 < 30.
SELECT defect_id, (('0x' || substr(md5('42:' || CAST(defect_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 30 AS is_test FROM rail_defects
