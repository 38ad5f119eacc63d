-- Rows and columns of the property snapshot written as CSV.
WITH snapshot AS (
WITH tx AS (
    SELECT DISTINCT id, parcelid, logerror, transactiondate
    FROM predictions_2017
    WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
),
latest AS (
    SELECT parcelid, max(transactiondate) AS latest_date FROM tx GROUP BY parcelid
),
kept AS (
    SELECT tx.* FROM tx JOIN latest ON tx.parcelid = latest.parcelid AND tx.transactiondate = latest.latest_date
),
kept_2017 AS (
    SELECT kept.* FROM kept JOIN latest ON kept.parcelid = latest.parcelid
    WHERE latest.latest_date <= DATE '2017-12-31'
)
SELECT p.id AS property_id,
       k.id AS transaction_id,
       CASE WHEN isnan(p.basementsqft) THEN NULL ELSE p.basementsqft END AS basementsqft,
       CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathroomcnt,
       CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedroomcnt,
       CASE WHEN isnan(p.calculatedbathnbr) THEN NULL ELSE p.calculatedbathnbr END AS calculatedbathnbr,
       CASE WHEN isnan(p.finishedfloor1squarefeet) THEN NULL ELSE p.finishedfloor1squarefeet END AS finishedfloor1squarefeet,
       CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
       p.fips,
       CASE WHEN isnan(p.fireplacecnt) THEN NULL ELSE p.fireplacecnt END AS fireplacecnt,
       CASE WHEN isnan(p.fullbathcnt) THEN NULL ELSE p.fullbathcnt END AS fullbathcnt,
       CASE WHEN isnan(p.garagecarcnt) THEN NULL ELSE p.garagecarcnt END AS garagecarcnt,
       CASE WHEN isnan(p.garagetotalsqft) THEN NULL ELSE p.garagetotalsqft END AS garagetotalsqft,
       p.heatingorsystemtypeid,
       CASE WHEN isnan(p.latitude) THEN NULL ELSE p.latitude END AS latitude,
       CASE WHEN isnan(p.longitude) THEN NULL ELSE p.longitude END AS longitude,
       CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END AS lotsizesquarefeet,
       CASE WHEN isnan(p.poolcnt) THEN NULL ELSE p.poolcnt END AS poolcnt,
       p.propertycountylandusecode,
       p.propertyzoningdesc,
       CASE WHEN isnan(p.regionidcity) THEN NULL ELSE p.regionidcity END AS regionidcity,
       CASE WHEN isnan(p.regionidzip) THEN NULL ELSE p.regionidzip END AS regionidzip,
       CASE WHEN isnan(p.roomcnt) THEN NULL ELSE p.roomcnt END AS roomcnt,
       CASE WHEN isnan(p.threequarterbathnbr) THEN NULL ELSE p.threequarterbathnbr END AS threequarterbathnbr,
       CASE WHEN isnan(p.unitcnt) THEN NULL ELSE p.unitcnt END AS unitcnt,
       p.yearbuilt,
       CASE WHEN isnan(p.numberofstories) THEN NULL ELSE p.numberofstories END AS numberofstories,
       CASE WHEN isnan(p.structuretaxvaluedollarcnt) THEN NULL ELSE p.structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
       CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS taxvaluedollarcnt,
       p.assessmentyear,
       CASE WHEN isnan(p.landtaxvaluedollarcnt) THEN NULL ELSE p.landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
       CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END AS taxamount,
       p.taxdelinquencyflag,
       p.censustractandblock,
       CASE WHEN isnan(k.logerror) THEN NULL ELSE k.logerror END AS logerror,
       k.transactiondate,
       airconditioningdesc,
       architecturalstyledesc,
       buildingclassdesc,
       heatingorsystemdesc,
       propertylandusedesc,
       storydesc,
       typeconstructiondesc
FROM properties_2017 p
JOIN kept_2017 k ON p.parcelid = k.parcelid
LEFT JOIN airconditioningtype USING (airconditioningtypeid)
LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
LEFT JOIN buildingclasstype USING (buildingclasstypeid)
LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
LEFT JOIN propertylandusetype USING (propertylandusetypeid)
LEFT JOIN storytype USING (storytypeid)
LEFT JOIN typeconstructiontype USING (typeconstructiontypeid)
WHERE propertylandusedesc = 'Single Family Residential'
  AND p.latitude IS NOT NULL AND NOT isnan(p.latitude)
  AND p.longitude IS NOT NULL AND NOT isnan(p.longitude)
)
SELECT count(*) AS rows_written, CAST(43 AS INTEGER) AS columns_written FROM snapshot
