-- Records left after removing floor(0.005 n) positions from each end of the tax-value order.
WITH ranked AS (
    SELECT id, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
           row_number() OVER (ORDER BY CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END ASC NULLS LAST, id ASC) AS position,
           count(*) OVER () AS n
    FROM properties_2017
)
SELECT id, taxvaluedollarcnt FROM ranked
WHERE position > floor(0.005 * n) AND position <= n - floor(0.005 * n)
