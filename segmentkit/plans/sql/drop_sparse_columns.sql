-- Missing share of every property column and whether it meets the 75 percent requirement.
WITH shares AS (
SELECT 'parcelid' AS column_name, CAST(count(*) FILTER (WHERE parcelid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, CAST(count(*) FILTER (WHERE airconditioningtypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, CAST(count(*) FILTER (WHERE architecturalstyletypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'basementsqft' AS column_name, CAST(count(*) FILTER (WHERE (basementsqft IS NULL OR isnan(basementsqft))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(count(*) FILTER (WHERE (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(count(*) FILTER (WHERE (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, CAST(count(*) FILTER (WHERE buildingclasstypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, CAST(count(*) FILTER (WHERE buildingqualitytypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, CAST(count(*) FILTER (WHERE (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'decktypeid' AS column_name, CAST(count(*) FILTER (WHERE decktypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'finishedfloor1squarefeet' AS column_name, CAST(count(*) FILTER (WHERE (finishedfloor1squarefeet IS NULL OR isnan(finishedfloor1squarefeet))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(count(*) FILTER (WHERE (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, CAST(count(*) FILTER (WHERE fips IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, CAST(count(*) FILTER (WHERE (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, CAST(count(*) FILTER (WHERE (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, CAST(count(*) FILTER (WHERE (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'garagetotalsqft' AS column_name, CAST(count(*) FILTER (WHERE (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, CAST(count(*) FILTER (WHERE heatingorsystemtypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, CAST(count(*) FILTER (WHERE (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, CAST(count(*) FILTER (WHERE (poolcnt IS NULL OR isnan(poolcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'pooltypeid10' AS column_name, CAST(count(*) FILTER (WHERE pooltypeid10 IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'pooltypeid2' AS column_name, CAST(count(*) FILTER (WHERE pooltypeid2 IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'pooltypeid7' AS column_name, CAST(count(*) FILTER (WHERE pooltypeid7 IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, CAST(count(*) FILTER (WHERE propertycountylandusecode IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, CAST(count(*) FILTER (WHERE propertylandusetypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, CAST(count(*) FILTER (WHERE propertyzoningdesc IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, CAST(count(*) FILTER (WHERE (regionidcity IS NULL OR isnan(regionidcity))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, CAST(count(*) FILTER (WHERE (regionidzip IS NULL OR isnan(regionidzip))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, CAST(count(*) FILTER (WHERE (roomcnt IS NULL OR isnan(roomcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, CAST(count(*) FILTER (WHERE storytypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'threequarterbathnbr' AS column_name, CAST(count(*) FILTER (WHERE (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, CAST(count(*) FILTER (WHERE typeconstructiontypeid IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, CAST(count(*) FILTER (WHERE (unitcnt IS NULL OR isnan(unitcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, CAST(count(*) FILTER (WHERE yearbuilt IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, CAST(count(*) FILTER (WHERE (numberofstories IS NULL OR isnan(numberofstories))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, CAST(count(*) FILTER (WHERE (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CAST(count(*) FILTER (WHERE (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, CAST(count(*) FILTER (WHERE assessmentyear IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, CAST(count(*) FILTER (WHERE (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, CAST(count(*) FILTER (WHERE (taxamount IS NULL OR isnan(taxamount))) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, CAST(count(*) FILTER (WHERE taxdelinquencyflag IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, CAST(count(*) FILTER (WHERE censustractandblock IS NULL) AS DOUBLE) / count(*) AS missing_share FROM properties_2017
)
SELECT column_name, missing_share, NOT (missing_share > CAST(1.0 AS DOUBLE) - CAST(0.75 AS DOUBLE)) AS kept FROM shares
