-- Per-dimension statistics of the complete numeric vectors.
WITH v AS (SELECT size, weight, mgt, age, rolled_year, cum_mgt FROM rail_defects WHERE size IS NOT NULL AND NOT isnan(size) AND weight IS NOT NULL AND NOT isnan(weight) AND mgt IS NOT NULL AND NOT isnan(mgt) AND age IS NOT NULL AND NOT isnan(age) AND rolled_year IS NOT NULL AND NOT isnan(rolled_year) AND cum_mgt IS NOT NULL AND NOT isnan(cum_mgt))
SELECT 0 AS dim, count(size)::BIGINT AS count, avg(size) AS mean, var_samp(size) AS variance, max(size) AS max, min(size) AS min, count(*) FILTER (WHERE size <> 0)::BIGINT AS nonzeros, sum(abs(size)) AS l1, sqrt(sum(size * size)) AS l2 FROM v
UNION ALL
SELECT 1 AS dim, count(weight)::BIGINT AS count, avg(weight) AS mean, var_samp(weight) AS variance, max(weight) AS max, min(weight) AS min, count(*) FILTER (WHERE weight <> 0)::BIGINT AS nonzeros, sum(abs(weight)) AS l1, sqrt(sum(weight * weight)) AS l2 FROM v
UNION ALL
SELECT 2 AS dim, count(mgt)::BIGINT AS count, avg(mgt) AS mean, var_samp(mgt) AS variance, max(mgt) AS max, min(mgt) AS min, count(*) FILTER (WHERE mgt <> 0)::BIGINT AS nonzeros, sum(abs(mgt)) AS l1, sqrt(sum(mgt * mgt)) AS l2 FROM v
UNION ALL
SELECT 3 AS dim, count(age)::BIGINT AS count, avg(age) AS mean, var_samp(age) AS variance, max(age) AS max, min(age) AS min, count(*) FILTER (WHERE age <> 0)::BIGINT AS nonzeros, sum(abs(age)) AS l1, sqrt(sum(age * age)) AS l2 FROM v
UNION ALL
SELECT 4 AS dim, count(rolled_year)::BIGINT AS count, avg(rolled_year) AS mean, var_samp(rolled_year) AS variance, max(rolled_year) AS max, min(rolled_year) AS min, count(*) FILTER (WHERE rolled_year <> 0)::BIGINT AS nonzeros, sum(abs(rolled_year)) AS l1, sqrt(sum(rolled_year * rolled_year)) AS l2 FROM v
UNION ALL
SELECT 5 AS dim, count(cum_mgt)::BIGINT AS count, avg(cum_mgt) AS mean, var_samp(cum_mgt) AS variance, max(cum_mgt) AS max, min(cum_mgt) AS min, count(*) FILTER (WHERE cum_mgt <> 0)::BIGINT AS nonzeros, sum(abs(cum_mgt)) AS l1, sqrt(sum(cum_mgt * cum_mgt)) AS l2 FROM v
