-- Distinct species in code-point order.
SELECT species, CAST(row_number() OVER (ORDER BY species COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT species FROM flowers WHERE species IS NOT NULL)
