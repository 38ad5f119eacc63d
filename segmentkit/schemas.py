"""Declared schemas of the source tables.

Sources are read with these schemas rather than inferred ones, so a file with a drifted
type fails at read time instead of changing a result downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()

# Column order of the county assessor's property export.
PROPERTIES = T.StructType(
    [
        T.StructField("id", _L, False),
        T.StructField("parcelid", _L, False),
        T.StructField("airconditioningtypeid", _I),
        T.StructField("architecturalstyletypeid", _I),
        T.StructField("basementsqft", _D),
        T.StructField("bathroomcnt", _D),
        T.StructField("bedroomcnt", _D),
        T.StructField("buildingclasstypeid", _I),
        T.StructField("buildingqualitytypeid", _I),
        T.StructField("calculatedbathnbr", _D),
        T.StructField("decktypeid", _I),
        T.StructField("finishedfloor1squarefeet", _D),
        T.StructField("calculatedfinishedsquarefeet", _D),
        T.StructField("fips", _I),
        T.StructField("fireplacecnt", _D),
        T.StructField("fullbathcnt", _D),
        T.StructField("garagecarcnt", _D),
        T.StructField("garagetotalsqft", _D),
        T.StructField("heatingorsystemtypeid", _I),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("lotsizesquarefeet", _D),
        T.StructField("poolcnt", _D),
        T.StructField("pooltypeid10", _I),
        T.StructField("pooltypeid2", _I),
        T.StructField("pooltypeid7", _I),
        T.StructField("propertycountylandusecode", _S),
        T.StructField("propertylandusetypeid", _I),
        T.StructField("propertyzoningdesc", _S),
        T.StructField("regionidcity", _D),
        T.StructField("regionidzip", _D),
        T.StructField("roomcnt", _D),
        T.StructField("storytypeid", _I),
        T.StructField("threequarterbathnbr", _D),
        T.StructField("typeconstructiontypeid", _I),
        T.StructField("unitcnt", _D),
        T.StructField("yearbuilt", _I),
        T.StructField("numberofstories", _D),
        T.StructField("structuretaxvaluedollarcnt", _D),
        T.StructField("taxvaluedollarcnt", _D),
        T.StructField("assessmentyear", _I),
        T.StructField("landtaxvaluedollarcnt", _D),
        T.StructField("taxamount", _D),
        T.StructField("taxdelinquencyflag", _S),
        T.StructField("censustractandblock", _L),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("id", _L, False),
        T.StructField("parcelid", _L),
        T.StructField("logerror", _D),
        T.StructField("transactiondate", T.DateType()),
    ]
)

# The seven code lookups: table name -> (code column, description column).
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}


def lookup_schema(table: str) -> T.StructType:
    code, desc = LOOKUPS[table]
    return T.StructType([T.StructField(code, _I, False), T.StructField(desc, _S)])


CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", _L, False),
        T.StructField("gender", _S),
        T.StructField("age", _I),
        T.StructField("annual_income", _I),
        T.StructField("spending_score", _I),
    ]
)

FLOWERS = T.StructType(
    [
        T.StructField("flower_id", _L, False),
        T.StructField("sepal_length", _D),
        T.StructField("sepal_width", _D),
        T.StructField("petal_length", _D),
        T.StructField("petal_width", _D),
        T.StructField("species", _S),
    ]
)

SCHEMAS = {
    "properties_2017": PROPERTIES,
    "predictions_2017": TRANSACTIONS,
    "mall_customers": CUSTOMERS,
    "flowers": FLOWERS,
    **{name: lookup_schema(name) for name in LOOKUPS},
}
