-- Distinct (size, age) pairs with their multiplicity.
SELECT size, age, count(*)::BIGINT AS n FROM rail_defects
WHERE size IS NOT NULL AND NOT isnan(size) AND age IS NOT NULL AND NOT isnan(age)
GROUP BY size, age
