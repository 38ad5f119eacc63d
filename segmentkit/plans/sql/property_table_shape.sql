-- Rows and columns of the property table.
SELECT count(*) AS rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'properties_2017') AS INTEGER) AS columns
FROM properties_2017
