-- Records per exact non-null zoning description.
SELECT propertyzoningdesc, count(*) AS records FROM properties_2017 WHERE propertyzoningdesc IS NOT NULL GROUP BY 1
