-- Position of each record in ascending tax-value order, missing last, ties by id.
WITH ranked AS (
    SELECT id, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
           row_number() OVER (ORDER BY CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END ASC NULLS LAST, id ASC) AS position,
           count(*) OVER () AS n
    FROM properties_2017
)
SELECT id, taxvaluedollarcnt, position FROM ranked
