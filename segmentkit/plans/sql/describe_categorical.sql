-- Count, distinct values, most frequent value (smallest on ties) and its frequency per text column.
WITH long AS (
    SELECT 'propertycountylandusecode' AS column_name, propertycountylandusecode AS value FROM properties_2017 WHERE propertycountylandusecode IS NOT NULL
UNION ALL
    SELECT 'propertyzoningdesc' AS column_name, propertyzoningdesc AS value FROM properties_2017 WHERE propertyzoningdesc IS NOT NULL
UNION ALL
    SELECT 'taxdelinquencyflag' AS column_name, taxdelinquencyflag AS value FROM properties_2017 WHERE taxdelinquencyflag IS NOT NULL
),
freq AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC) AS r FROM freq
),
names(column_name) AS (VALUES ('propertycountylandusecode'), ('propertyzoningdesc'), ('taxdelinquencyflag'))
SELECT names.column_name,
       coalesce((SELECT sum(n) FROM freq f WHERE f.column_name = names.column_name), 0)::BIGINT AS count,
       (SELECT count(*) FROM freq f WHERE f.column_name = names.column_name) AS unique,
       (SELECT value FROM ranked r WHERE r.column_name = names.column_name AND r = 1) AS top,
       (SELECT n FROM ranked r WHERE r.column_name = names.column_name AND r = 1) AS freq
FROM names
