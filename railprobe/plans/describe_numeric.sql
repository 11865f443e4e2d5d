-- Mean, sample variance and deviation, extremes and missing count per numeric column.
SELECT 'milepost' AS column, avg(CASE WHEN isnan(milepost) THEN NULL ELSE milepost END) AS mean, var_samp(CASE WHEN isnan(milepost) THEN NULL ELSE milepost END) AS variance, stddev_samp(CASE WHEN isnan(milepost) THEN NULL ELSE milepost END) AS stddev, max(CASE WHEN isnan(milepost) THEN NULL ELSE milepost END) AS max, min(CASE WHEN isnan(milepost) THEN NULL ELSE milepost END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(milepost) THEN NULL ELSE milepost END IS NULL)::BIGINT AS missing FROM rail_defects
UNION ALL
SELECT 'size' AS column, avg(CASE WHEN isnan(size) THEN NULL ELSE size END) AS mean, var_samp(CASE WHEN isnan(size) THEN NULL ELSE size END) AS variance, stddev_samp(CASE WHEN isnan(size) THEN NULL ELSE size END) AS stddev, max(CASE WHEN isnan(size) THEN NULL ELSE size END) AS max, min(CASE WHEN isnan(size) THEN NULL ELSE size END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(size) THEN NULL ELSE size END IS NULL)::BIGINT AS missing FROM rail_defects
UNION ALL
SELECT 'rolled_year' AS column, avg(CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END) AS mean, var_samp(CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END) AS variance, stddev_samp(CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END) AS stddev, max(CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END) AS max, min(CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(rolled_year) THEN NULL ELSE rolled_year END IS NULL)::BIGINT AS missing FROM rail_defects
UNION ALL
SELECT 'weight' AS column, avg(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS mean, var_samp(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS variance, stddev_samp(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS stddev, max(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS max, min(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(weight) THEN NULL ELSE weight END IS NULL)::BIGINT AS missing FROM rail_defects
UNION ALL
SELECT 'mgt' AS column, avg(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS mean, var_samp(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS variance, stddev_samp(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS stddev, max(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS max, min(CASE WHEN isnan(mgt) THEN NULL ELSE mgt END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(mgt) THEN NULL ELSE mgt END IS NULL)::BIGINT AS missing FROM rail_defects
UNION ALL
SELECT 'age' AS column, avg(CASE WHEN isnan(age) THEN NULL ELSE age END) AS mean, var_samp(CASE WHEN isnan(age) THEN NULL ELSE age END) AS variance, stddev_samp(CASE WHEN isnan(age) THEN NULL ELSE age END) AS stddev, max(CASE WHEN isnan(age) THEN NULL ELSE age END) AS max, min(CASE WHEN isnan(age) THEN NULL ELSE age END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(age) THEN NULL ELSE age END IS NULL)::BIGINT AS missing FROM rail_defects
UNION ALL
SELECT 'cum_mgt' AS column, avg(CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END) AS mean, var_samp(CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END) AS variance, stddev_samp(CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END) AS stddev, max(CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END) AS max, min(CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END) AS min, count(*) FILTER (WHERE CASE WHEN isnan(cum_mgt) THEN NULL ELSE cum_mgt END IS NULL)::BIGINT AS missing FROM rail_defects
