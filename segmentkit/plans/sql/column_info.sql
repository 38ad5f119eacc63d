-- Position, Spark type name and non-missing count per property column.
SELECT 'id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (id IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'parcelid' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (parcelid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, CAST(3 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (airconditioningtypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, CAST(4 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (architecturalstyletypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'basementsqft' AS column_name, CAST(5 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((basementsqft IS NULL OR isnan(basementsqft)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((bathroomcnt IS NULL OR isnan(bathroomcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(7 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((bedroomcnt IS NULL OR isnan(bedroomcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, CAST(8 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (buildingclasstypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, CAST(9 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (buildingqualitytypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'decktypeid' AS column_name, CAST(11 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (decktypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'finishedfloor1squarefeet' AS column_name, CAST(12 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((finishedfloor1squarefeet IS NULL OR isnan(finishedfloor1squarefeet)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(13 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, CAST(14 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (fips IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, CAST(15 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((fireplacecnt IS NULL OR isnan(fireplacecnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, CAST(16 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((fullbathcnt IS NULL OR isnan(fullbathcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, CAST(17 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((garagecarcnt IS NULL OR isnan(garagecarcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'garagetotalsqft' AS column_name, CAST(18 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((garagetotalsqft IS NULL OR isnan(garagetotalsqft)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, CAST(19 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (heatingorsystemtypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, CAST(20 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((latitude IS NULL OR isnan(latitude)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, CAST(21 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((longitude IS NULL OR isnan(longitude)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, CAST(22 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, CAST(23 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((poolcnt IS NULL OR isnan(poolcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'pooltypeid10' AS column_name, CAST(24 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (pooltypeid10 IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'pooltypeid2' AS column_name, CAST(25 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (pooltypeid2 IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'pooltypeid7' AS column_name, CAST(26 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (pooltypeid7 IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, CAST(27 AS INTEGER) AS position, 'string' AS data_type, count(*) FILTER (WHERE NOT (propertycountylandusecode IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, CAST(28 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (propertylandusetypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, CAST(29 AS INTEGER) AS position, 'string' AS data_type, count(*) FILTER (WHERE NOT (propertyzoningdesc IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, CAST(30 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((regionidcity IS NULL OR isnan(regionidcity)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, CAST(31 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((regionidzip IS NULL OR isnan(regionidzip)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, CAST(32 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((roomcnt IS NULL OR isnan(roomcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, CAST(33 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (storytypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'threequarterbathnbr' AS column_name, CAST(34 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, CAST(35 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (typeconstructiontypeid IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, CAST(36 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((unitcnt IS NULL OR isnan(unitcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, CAST(37 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (yearbuilt IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, CAST(38 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((numberofstories IS NULL OR isnan(numberofstories)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, CAST(39 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CAST(40 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, CAST(41 AS INTEGER) AS position, 'int' AS data_type, count(*) FILTER (WHERE NOT (assessmentyear IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, CAST(42 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, CAST(43 AS INTEGER) AS position, 'double' AS data_type, count(*) FILTER (WHERE NOT ((taxamount IS NULL OR isnan(taxamount)))) AS non_missing FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, CAST(44 AS INTEGER) AS position, 'string' AS data_type, count(*) FILTER (WHERE NOT (taxdelinquencyflag IS NULL)) AS non_missing FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, CAST(45 AS INTEGER) AS position, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (censustractandblock IS NULL)) AS non_missing FROM properties_2017
