-- Records at 0-based positions 1000 to 1999 of the tax-value order.
WITH ranked AS (
    SELECT id, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
           row_number() OVER (ORDER BY CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END ASC NULLS LAST, id ASC) AS position,
           count(*) OVER () AS n
    FROM properties_2017
)
SELECT id, taxvaluedollarcnt, position - 1 AS position FROM ranked WHERE position - 1 >= 1000 AND position - 1 < 2000
