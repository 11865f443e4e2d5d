-- The 30 percent of rows with the smallest hashes, rounded up, are the test set.
SELECT defect_id, row_number() OVER (ORDER BY md5('42:' || CAST(defect_id AS VARCHAR))) <= ceil(30 * count(*) OVER () / 100) AS is_test FROM rail_defects
