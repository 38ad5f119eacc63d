-- Numeric property columns in schema order, with Spark type names.
SELECT column_name,
       CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name = 'properties_2017'
  AND data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT')
