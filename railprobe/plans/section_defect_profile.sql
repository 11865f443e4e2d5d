-- Defects of every mile, with the latest find and the most common type.
WITH r AS (SELECT DISTINCT ON (defect_id) nullif(trim(division, ' ' || chr(9)), '') AS division, nullif(trim(sub_division, ' ' || chr(9)), '') AS sub_division,
  CASE WHEN NOT isnan(milepost) THEN floor(milepost)::BIGINT END AS mile, nullif(trim(defect_type, ' ' || chr(9)), '') AS t, trim(date_found, ' ' || chr(9)) AS f FROM rail_defects),
p AS (SELECT *, CASE WHEN regexp_full_match(f, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(f AS DATE)
  WHEN regexp_full_match(f, '\d{1,2}/\d{1,2}/(\d{4}|\d{2})') THEN try_cast(
    concat(CASE WHEN length(split_part(f, '/', 3)) = 2 THEN '20' ELSE '' END, split_part(f, '/', 3), '-', split_part(f, '/', 1), '-', split_part(f, '/', 2)) AS DATE) END AS found FROM r),
c AS (SELECT division, sub_division, mile, t, count(*) AS n FROM p GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY division, sub_division, mile ORDER BY t IS NULL, n DESC, t) AS place FROM c),
s AS (SELECT division, sub_division, mile, count(*) AS defects, max(found) AS last_found FROM p GROUP BY ALL)
SELECT s.*, n.t AS top_type, CASE WHEN n.t IS NULL THEN 0 ELSE n.n END AS top_count FROM s JOIN n ON place = 1
  AND s.division IS NOT DISTINCT FROM n.division AND s.sub_division IS NOT DISTINCT FROM n.sub_division AND s.mile IS NOT DISTINCT FROM n.mile
