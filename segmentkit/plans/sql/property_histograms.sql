-- Ten equal-width bins per explored column; the last bin holds the maximum.
WITH vals AS (SELECT 'bathroomcnt' AS column_name, CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((bathroomcnt IS NULL OR isnan(bathroomcnt)))
    UNION ALL SELECT 'bedroomcnt' AS column_name, CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((bedroomcnt IS NULL OR isnan(bedroomcnt)))
    UNION ALL SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)))
    UNION ALL SELECT 'fips' AS column_name, CAST(fips AS DOUBLE) AS value FROM properties_2017 WHERE NOT (fips IS NULL)
    UNION ALL SELECT 'yearbuilt' AS column_name, CAST(yearbuilt AS DOUBLE) AS value FROM properties_2017 WHERE NOT (yearbuilt IS NULL)
    UNION ALL SELECT 'taxvaluedollarcnt' AS column_name, CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)))
    UNION ALL SELECT 'fullbathcnt' AS column_name, CAST(CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((fullbathcnt IS NULL OR isnan(fullbathcnt)))),
rng AS (
    SELECT column_name, count(*) AS n,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM vals GROUP BY column_name
),
edges AS (
    SELECT column_name, n, b,
           CASE WHEN b = 0 THEN lo ELSE lo + b * ((hi - lo) / 10) END AS lower,
           CASE WHEN b + 1 = 10 THEN hi ELSE lo + (b + 1) * ((hi - lo) / 10) END AS upper
    FROM rng, range(0, 10) t(b)
),
placed AS (
    SELECT e.column_name, e.b, count(v.value) AS count
    FROM edges e LEFT JOIN vals v ON v.column_name = e.column_name
         AND v.value >= e.lower AND (v.value < e.upper OR (e.b + 1 = 10 AND v.value <= e.upper))
    GROUP BY e.column_name, e.b
)
SELECT p.column_name, CAST(p.b + 1 AS INTEGER) AS bin, e.lower, e.upper, p.count
FROM placed p JOIN edges e ON p.column_name = e.column_name AND p.b = e.b
