-- Thirty-bin density histogram of log error over distinct transactions.
WITH vals AS (SELECT 'logerror' AS column_name, logerror AS value FROM (SELECT DISTINCT id, logerror FROM predictions_2017) WHERE logerror IS NOT NULL AND NOT isnan(logerror)),
rng AS (
    SELECT column_name, count(*) AS n,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM vals GROUP BY column_name
),
edges AS (
    SELECT column_name, n, b,
           CASE WHEN b = 0 THEN lo ELSE lo + b * ((hi - lo) / 30) END AS lower,
           CASE WHEN b + 1 = 30 THEN hi ELSE lo + (b + 1) * ((hi - lo) / 30) END AS upper
    FROM rng, range(0, 30) t(b)
),
placed AS (
    SELECT e.column_name, e.b, count(v.value) AS count
    FROM edges e LEFT JOIN vals v ON v.column_name = e.column_name
         AND v.value >= e.lower AND (v.value < e.upper OR (e.b + 1 = 30 AND v.value <= e.upper))
    GROUP BY e.column_name, e.b
)
SELECT CAST(p.b + 1 AS INTEGER) AS bin, e.lower, e.upper, p.count, p.count / (e.n * (e.upper - e.lower)) AS density
FROM placed p JOIN edges e ON p.column_name = e.column_name AND p.b = e.b
