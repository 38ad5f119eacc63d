-- Numeric columns (id aside) with more than 20 distinct non-missing values.
WITH long AS (
    SELECT id, 'parcelid' AS column_name, CAST(parcelid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (parcelid IS NULL)
UNION ALL
    SELECT id, 'airconditioningtypeid' AS column_name, CAST(airconditioningtypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (airconditioningtypeid IS NULL)
UNION ALL
    SELECT id, 'architecturalstyletypeid' AS column_name, CAST(architecturalstyletypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (architecturalstyletypeid IS NULL)
UNION ALL
    SELECT id, 'basementsqft' AS column_name, CAST(CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((basementsqft IS NULL OR isnan(basementsqft)))
UNION ALL
    SELECT id, 'bathroomcnt' AS column_name, CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((bathroomcnt IS NULL OR isnan(bathroomcnt)))
UNION ALL
    SELECT id, 'bedroomcnt' AS column_name, CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((bedroomcnt IS NULL OR isnan(bedroomcnt)))
UNION ALL
    SELECT id, 'buildingclasstypeid' AS column_name, CAST(buildingclasstypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (buildingclasstypeid IS NULL)
UNION ALL
    SELECT id, 'buildingqualitytypeid' AS column_name, CAST(buildingqualitytypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (buildingqualitytypeid IS NULL)
UNION ALL
    SELECT id, 'calculatedbathnbr' AS column_name, CAST(CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)))
UNION ALL
    SELECT id, 'decktypeid' AS column_name, CAST(decktypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (decktypeid IS NULL)
UNION ALL
    SELECT id, 'finishedfloor1squarefeet' AS column_name, CAST(CASE WHEN isnan(finishedfloor1squarefeet) THEN NULL ELSE finishedfloor1squarefeet END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((finishedfloor1squarefeet IS NULL OR isnan(finishedfloor1squarefeet)))
UNION ALL
    SELECT id, 'calculatedfinishedsquarefeet' AS column_name, CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)))
UNION ALL
    SELECT id, 'fips' AS column_name, CAST(fips AS DOUBLE) AS value FROM properties_2017 WHERE NOT (fips IS NULL)
UNION ALL
    SELECT id, 'fireplacecnt' AS column_name, CAST(CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((fireplacecnt IS NULL OR isnan(fireplacecnt)))
UNION ALL
    SELECT id, 'fullbathcnt' AS column_name, CAST(CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((fullbathcnt IS NULL OR isnan(fullbathcnt)))
UNION ALL
    SELECT id, 'garagecarcnt' AS column_name, CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((garagecarcnt IS NULL OR isnan(garagecarcnt)))
UNION ALL
    SELECT id, 'garagetotalsqft' AS column_name, CAST(CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((garagetotalsqft IS NULL OR isnan(garagetotalsqft)))
UNION ALL
    SELECT id, 'heatingorsystemtypeid' AS column_name, CAST(heatingorsystemtypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (heatingorsystemtypeid IS NULL)
UNION ALL
    SELECT id, 'latitude' AS column_name, CAST(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((latitude IS NULL OR isnan(latitude)))
UNION ALL
    SELECT id, 'longitude' AS column_name, CAST(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((longitude IS NULL OR isnan(longitude)))
UNION ALL
    SELECT id, 'lotsizesquarefeet' AS column_name, CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)))
UNION ALL
    SELECT id, 'poolcnt' AS column_name, CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((poolcnt IS NULL OR isnan(poolcnt)))
UNION ALL
    SELECT id, 'pooltypeid10' AS column_name, CAST(pooltypeid10 AS DOUBLE) AS value FROM properties_2017 WHERE NOT (pooltypeid10 IS NULL)
UNION ALL
    SELECT id, 'pooltypeid2' AS column_name, CAST(pooltypeid2 AS DOUBLE) AS value FROM properties_2017 WHERE NOT (pooltypeid2 IS NULL)
UNION ALL
    SELECT id, 'pooltypeid7' AS column_name, CAST(pooltypeid7 AS DOUBLE) AS value FROM properties_2017 WHERE NOT (pooltypeid7 IS NULL)
UNION ALL
    SELECT id, 'propertylandusetypeid' AS column_name, CAST(propertylandusetypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (propertylandusetypeid IS NULL)
UNION ALL
    SELECT id, 'regionidcity' AS column_name, CAST(CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((regionidcity IS NULL OR isnan(regionidcity)))
UNION ALL
    SELECT id, 'regionidzip' AS column_name, CAST(CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((regionidzip IS NULL OR isnan(regionidzip)))
UNION ALL
    SELECT id, 'roomcnt' AS column_name, CAST(CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((roomcnt IS NULL OR isnan(roomcnt)))
UNION ALL
    SELECT id, 'storytypeid' AS column_name, CAST(storytypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (storytypeid IS NULL)
UNION ALL
    SELECT id, 'threequarterbathnbr' AS column_name, CAST(CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)))
UNION ALL
    SELECT id, 'typeconstructiontypeid' AS column_name, CAST(typeconstructiontypeid AS DOUBLE) AS value FROM properties_2017 WHERE NOT (typeconstructiontypeid IS NULL)
UNION ALL
    SELECT id, 'unitcnt' AS column_name, CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((unitcnt IS NULL OR isnan(unitcnt)))
UNION ALL
    SELECT id, 'yearbuilt' AS column_name, CAST(yearbuilt AS DOUBLE) AS value FROM properties_2017 WHERE NOT (yearbuilt IS NULL)
UNION ALL
    SELECT id, 'numberofstories' AS column_name, CAST(CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((numberofstories IS NULL OR isnan(numberofstories)))
UNION ALL
    SELECT id, 'structuretaxvaluedollarcnt' AS column_name, CAST(CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)))
UNION ALL
    SELECT id, 'taxvaluedollarcnt' AS column_name, CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)))
UNION ALL
    SELECT id, 'assessmentyear' AS column_name, CAST(assessmentyear AS DOUBLE) AS value FROM properties_2017 WHERE NOT (assessmentyear IS NULL)
UNION ALL
    SELECT id, 'landtaxvaluedollarcnt' AS column_name, CAST(CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)))
UNION ALL
    SELECT id, 'taxamount' AS column_name, CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE) AS value FROM properties_2017 WHERE NOT ((taxamount IS NULL OR isnan(taxamount)))
UNION ALL
    SELECT id, 'censustractandblock' AS column_name, CAST(censustractandblock AS DOUBLE) AS value FROM properties_2017 WHERE NOT (censustractandblock IS NULL)
),
positions(column_name, position) AS (
    VALUES
        ('parcelid', 2),
        ('airconditioningtypeid', 3),
        ('architecturalstyletypeid', 4),
        ('basementsqft', 5),
        ('bathroomcnt', 6),
        ('bedroomcnt', 7),
        ('buildingclasstypeid', 8),
        ('buildingqualitytypeid', 9),
        ('calculatedbathnbr', 10),
        ('decktypeid', 11),
        ('finishedfloor1squarefeet', 12),
        ('calculatedfinishedsquarefeet', 13),
        ('fips', 14),
        ('fireplacecnt', 15),
        ('fullbathcnt', 16),
        ('garagecarcnt', 17),
        ('garagetotalsqft', 18),
        ('heatingorsystemtypeid', 19),
        ('latitude', 20),
        ('longitude', 21),
        ('lotsizesquarefeet', 22),
        ('poolcnt', 23),
        ('pooltypeid10', 24),
        ('pooltypeid2', 25),
        ('pooltypeid7', 26),
        ('propertylandusetypeid', 28),
        ('regionidcity', 30),
        ('regionidzip', 31),
        ('roomcnt', 32),
        ('storytypeid', 33),
        ('threequarterbathnbr', 34),
        ('typeconstructiontypeid', 35),
        ('unitcnt', 36),
        ('yearbuilt', 37),
        ('numberofstories', 38),
        ('structuretaxvaluedollarcnt', 39),
        ('taxvaluedollarcnt', 40),
        ('assessmentyear', 41),
        ('landtaxvaluedollarcnt', 42),
        ('taxamount', 43),
        ('censustractandblock', 45)
),
continuous AS (
    SELECT l.column_name, CAST(p.position AS INTEGER) AS position, count(DISTINCT l.value) AS distinct_values
    FROM long l JOIN positions p ON l.column_name = p.column_name
    GROUP BY l.column_name, p.position
    HAVING count(DISTINCT l.value) > 20
)
SELECT column_name, position, distinct_values FROM continuous
