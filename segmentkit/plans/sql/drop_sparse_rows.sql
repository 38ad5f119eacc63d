-- Property records with at most 25 percent of their 44 fields missing.
WITH per_row AS (SELECT id, CAST(CAST(parcelid IS NULL AS INTEGER) + CAST(airconditioningtypeid IS NULL AS INTEGER) + CAST(architecturalstyletypeid IS NULL AS INTEGER) + CAST((basementsqft IS NULL OR isnan(basementsqft)) AS INTEGER) + CAST((bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) + CAST((bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) + CAST(buildingclasstypeid IS NULL AS INTEGER) + CAST(buildingqualitytypeid IS NULL AS INTEGER) + CAST((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) + CAST(decktypeid IS NULL AS INTEGER) + CAST((finishedfloor1squarefeet IS NULL OR isnan(finishedfloor1squarefeet)) AS INTEGER) + CAST((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) + CAST(fips IS NULL AS INTEGER) + CAST((fireplacecnt IS NULL OR isnan(fireplacecnt)) AS INTEGER) + CAST((fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) + CAST((garagecarcnt IS NULL OR isnan(garagecarcnt)) AS INTEGER) + CAST((garagetotalsqft IS NULL OR isnan(garagetotalsqft)) AS INTEGER) + CAST(heatingorsystemtypeid IS NULL AS INTEGER) + CAST((latitude IS NULL OR isnan(latitude)) AS INTEGER) + CAST((longitude IS NULL OR isnan(longitude)) AS INTEGER) + CAST((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) + CAST((poolcnt IS NULL OR isnan(poolcnt)) AS INTEGER) + CAST(pooltypeid10 IS NULL AS INTEGER) + CAST(pooltypeid2 IS NULL AS INTEGER) + CAST(pooltypeid7 IS NULL AS INTEGER) + CAST(propertycountylandusecode IS NULL AS INTEGER) + CAST(propertylandusetypeid IS NULL AS INTEGER) + CAST(propertyzoningdesc IS NULL AS INTEGER) + CAST((regionidcity IS NULL OR isnan(regionidcity)) AS INTEGER) + CAST((regionidzip IS NULL OR isnan(regionidzip)) AS INTEGER) + CAST((roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) + CAST(storytypeid IS NULL AS INTEGER) + CAST((threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)) AS INTEGER) + CAST(typeconstructiontypeid IS NULL AS INTEGER) + CAST((unitcnt IS NULL OR isnan(unitcnt)) AS INTEGER) + CAST(yearbuilt IS NULL AS INTEGER) + CAST((numberofstories IS NULL OR isnan(numberofstories)) AS INTEGER) + CAST((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) + CAST((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) + CAST(assessmentyear IS NULL AS INTEGER) + CAST((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) + CAST((taxamount IS NULL OR isnan(taxamount)) AS INTEGER) + CAST(taxdelinquencyflag IS NULL AS INTEGER) + CAST(censustractandblock IS NULL AS INTEGER) AS INTEGER) AS missing_fields FROM properties_2017)
SELECT id, missing_fields FROM per_row
WHERE NOT (CAST(missing_fields AS DOUBLE) / 44.0 > CAST(1.0 AS DOUBLE) - CAST(0.75 AS DOUBLE))
