-- County-code indicators in long form, the smallest code dropped.
WITH levels AS (
    SELECT fips AS level FROM (SELECT DISTINCT fips FROM properties_2017 WHERE fips IS NOT NULL)
    WHERE fips > (SELECT min(fips) FROM properties_2017)
)
SELECT p.id, l.level, CASE WHEN p.fips = l.level THEN 1 ELSE 0 END AS indicator
FROM properties_2017 p, levels l
