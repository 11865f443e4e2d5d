-- Label code and the present non-zero features as index:value, shortest text.
WITH l AS (SELECT t, (row_number() OVER (ORDER BY t) - 1)::DOUBLE AS code FROM (SELECT DISTINCT nullif(trim(defect_type, ' ' || chr(9)), '') AS t FROM rail_defects WHERE nullif(trim(defect_type, ' ' || chr(9)), '') IS NOT NULL)),
r AS (SELECT r.*, l.code FROM rail_defects r JOIN l ON l.t = nullif(trim(r.defect_type, ' ' || chr(9)), ''))
SELECT defect_id, CASE WHEN code = floor(code) AND abs(code) < 1e15 THEN CAST(CAST(code AS BIGINT) AS VARCHAR) ELSE CAST(code AS VARCHAR) END || CASE WHEN size IS NOT NULL AND NOT isnan(size) AND size <> 0 THEN ' 1:' || CASE WHEN size = floor(size) AND abs(size) < 1e15 THEN CAST(CAST(size AS BIGINT) AS VARCHAR) ELSE CAST(size AS VARCHAR) END ELSE '' END || CASE WHEN weight IS NOT NULL AND NOT isnan(weight) AND weight <> 0 THEN ' 2:' || CASE WHEN weight = floor(weight) AND abs(weight) < 1e15 THEN CAST(CAST(weight AS BIGINT) AS VARCHAR) ELSE CAST(weight AS VARCHAR) END ELSE '' END || CASE WHEN mgt IS NOT NULL AND NOT isnan(mgt) AND mgt <> 0 THEN ' 3:' || CASE WHEN mgt = floor(mgt) AND abs(mgt) < 1e15 THEN CAST(CAST(mgt AS BIGINT) AS VARCHAR) ELSE CAST(mgt AS VARCHAR) END ELSE '' END || CASE WHEN age IS NOT NULL AND NOT isnan(age) AND age <> 0 THEN ' 4:' || CASE WHEN age = floor(age) AND abs(age) < 1e15 THEN CAST(CAST(age AS BIGINT) AS VARCHAR) ELSE CAST(age AS VARCHAR) END ELSE '' END || CASE WHEN rolled_year IS NOT NULL AND NOT isnan(rolled_year) AND rolled_year <> 0 THEN ' 5:' || CASE WHEN rolled_year = floor(rolled_year) AND abs(rolled_year) < 1e15 THEN CAST(CAST(rolled_year AS BIGINT) AS VARCHAR) ELSE CAST(rolled_year AS VARCHAR) END ELSE '' END || CASE WHEN cum_mgt IS NOT NULL AND NOT isnan(cum_mgt) AND cum_mgt <> 0 THEN ' 6:' || CASE WHEN cum_mgt = floor(cum_mgt) AND abs(cum_mgt) < 1e15 THEN CAST(CAST(cum_mgt AS BIGINT) AS VARCHAR) ELSE CAST(cum_mgt AS VARCHAR) END ELSE '' END || CASE WHEN milepost IS NOT NULL AND NOT isnan(milepost) AND milepost <> 0 THEN ' 7:' || CASE WHEN milepost = floor(milepost) AND abs(milepost) < 1e15 THEN CAST(CAST(milepost AS BIGINT) AS VARCHAR) ELSE CAST(milepost AS VARCHAR) END ELSE '' END AS line FROM r
