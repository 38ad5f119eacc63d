-- Exact distinct non-missing values per property column.
SELECT 'id' AS column_name, count(DISTINCT id) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'parcelid' AS column_name, count(DISTINCT parcelid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count(DISTINCT airconditioningtypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count(DISTINCT architecturalstyletypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'basementsqft' AS column_name, count(DISTINCT CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(DISTINCT CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(DISTINCT CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count(DISTINCT buildingclasstypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, count(DISTINCT buildingqualitytypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count(DISTINCT CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'decktypeid' AS column_name, count(DISTINCT decktypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'finishedfloor1squarefeet' AS column_name, count(DISTINCT CASE WHEN isnan(finishedfloor1squarefeet) THEN NULL ELSE finishedfloor1squarefeet END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(DISTINCT CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, count(DISTINCT fips) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, count(DISTINCT CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, count(DISTINCT CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(DISTINCT CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'garagetotalsqft' AS column_name, count(DISTINCT CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count(DISTINCT heatingorsystemtypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, count(DISTINCT CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, count(DISTINCT CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(DISTINCT CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, count(DISTINCT CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'pooltypeid10' AS column_name, count(DISTINCT pooltypeid10) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'pooltypeid2' AS column_name, count(DISTINCT pooltypeid2) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'pooltypeid7' AS column_name, count(DISTINCT pooltypeid7) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count(DISTINCT propertycountylandusecode) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count(DISTINCT propertylandusetypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count(DISTINCT propertyzoningdesc) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, count(DISTINCT CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, count(DISTINCT CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, count(DISTINCT CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, count(DISTINCT storytypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'threequarterbathnbr' AS column_name, count(DISTINCT CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count(DISTINCT typeconstructiontypeid) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, count(DISTINCT CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, count(DISTINCT yearbuilt) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, count(DISTINCT CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count(DISTINCT CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(DISTINCT CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, count(DISTINCT assessmentyear) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count(DISTINCT CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, count(DISTINCT CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, count(DISTINCT taxdelinquencyflag) AS distinct_values FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, count(DISTINCT censustractandblock) AS distinct_values FROM properties_2017
