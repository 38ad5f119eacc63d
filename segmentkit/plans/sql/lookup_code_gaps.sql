-- Property codes with no row in their lookup table.
SELECT 'airconditioningtype' AS lookup, p.airconditioningtypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.airconditioningtypeid IS NOT NULL AND p.airconditioningtypeid NOT IN (SELECT airconditioningtypeid FROM airconditioningtype) GROUP BY p.airconditioningtypeid
UNION ALL
SELECT 'architecturalstyletype' AS lookup, p.architecturalstyletypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.architecturalstyletypeid IS NOT NULL AND p.architecturalstyletypeid NOT IN (SELECT architecturalstyletypeid FROM architecturalstyletype) GROUP BY p.architecturalstyletypeid
UNION ALL
SELECT 'buildingclasstype' AS lookup, p.buildingclasstypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.buildingclasstypeid IS NOT NULL AND p.buildingclasstypeid NOT IN (SELECT buildingclasstypeid FROM buildingclasstype) GROUP BY p.buildingclasstypeid
UNION ALL
SELECT 'heatingorsystemtype' AS lookup, p.heatingorsystemtypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.heatingorsystemtypeid IS NOT NULL AND p.heatingorsystemtypeid NOT IN (SELECT heatingorsystemtypeid FROM heatingorsystemtype) GROUP BY p.heatingorsystemtypeid
UNION ALL
SELECT 'propertylandusetype' AS lookup, p.propertylandusetypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.propertylandusetypeid IS NOT NULL AND p.propertylandusetypeid NOT IN (SELECT propertylandusetypeid FROM propertylandusetype) GROUP BY p.propertylandusetypeid
UNION ALL
SELECT 'storytype' AS lookup, p.storytypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.storytypeid IS NOT NULL AND p.storytypeid NOT IN (SELECT storytypeid FROM storytype) GROUP BY p.storytypeid
UNION ALL
SELECT 'typeconstructiontype' AS lookup, p.typeconstructiontypeid AS code, count(*) AS records FROM properties_2017 p WHERE p.typeconstructiontypeid IS NOT NULL AND p.typeconstructiontypeid NOT IN (SELECT typeconstructiontypeid FROM typeconstructiontype) GROUP BY p.typeconstructiontypeid
