"""Jobs over the property records: the modelling snapshot, code descriptions and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.config import stable_dir
from segmentkit.functions.missing import nan_to_null
from segmentkit.operators.relational import (
    bounded_broadcast,
    exclude_values,
    join_lookups,
    where_equals,
    where_present,
)
from segmentkit.plans.transactions import CUTOFF, latest_transactions, transactions
from segmentkit.schemas import LOOKUPS, PROPERTIES
from segmentkit.sources.snapshot import cached_table
from segmentkit.sources.tables import read_lookups, read_table

SINGLE_FAMILY = "Single Family Residential"  # land-use description of a single-family home
MULTI_UNIT_COUNTS = [2, 3, 4]  # unit counts of duplexes, triplexes and quadruplexes

# Code ids left out of the snapshot; the heating code stays beside its description.
SNAPSHOT_DROPPED_CODES = [
    "airconditioningtypeid",
    "architecturalstyletypeid",
    "buildingclasstypeid",
    "buildingqualitytypeid",
    "decktypeid",
    "pooltypeid10",
    "pooltypeid2",
    "pooltypeid7",
    "propertylandusetypeid",
    "storytypeid",
    "typeconstructiontypeid",
]
DESCRIPTIONS = [desc for _code, desc in LOOKUPS.values()]
SNAPSHOT_KEY = ["property_id", "transaction_id"]
SNAPSHOT_MEASURES = [
    f.name for f in PROPERTIES.fields if f.name not in {"id", "parcelid", *SNAPSHOT_DROPPED_CODES}
]
SNAPSHOT_COLUMNS = SNAPSHOT_KEY + SNAPSHOT_MEASURES + ["logerror", "transactiondate"] + DESCRIPTIONS


def properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "properties_2017")


def build_snapshot(
    props: DataFrame,
    tx: DataFrame,
    lookups: list[tuple[DataFrame, str]],
    cutoff: str = CUTOFF,
    land_use: str = SINGLE_FAMILY,
) -> DataFrame:
    """Latest sale per parcel through ``cutoff`` joined to every record of its parcel,
    with code descriptions, restricted to ``land_use`` and geolocated records.

    One row per (property record, kept transaction). The land-use and location filters
    reach the property scan and the lookup, so only qualifying records are joined.
    """
    kept = latest_transactions(tx, max_date=cutoff).select(
        F.col("id").alias("transaction_id"), "parcelid", "logerror", "transactiondate"
    )
    described = join_lookups(where_present(props, ["latitude", "longitude"]), lookups)
    homes = where_equals(described, "propertylandusedesc", land_use)
    joined = homes.withColumnRenamed("id", "property_id").join(kept, "parcelid", "inner")
    return nan_to_null(joined.select(*SNAPSHOT_COLUMNS))


def property_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling snapshot, built once per data folder and reused while committed."""
    path = stable_dir(spark, "property_snapshot", data_dir)

    def build() -> DataFrame:
        return build_snapshot(properties(spark, data_dir), transactions(spark, data_dir), read_lookups(spark, data_dir))

    return cached_table(spark, path, build)


def property_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property record with its seven code descriptions."""
    described = join_lookups(properties(spark, data_dir), read_lookups(spark, data_dir))
    return described.select("id", "parcelid", *DESCRIPTIONS)


def single_family_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose land-use code describes exactly a single-family residence."""
    code, desc = LOOKUPS["propertylandusetype"]
    land = where_equals(read_table(spark, data_dir, "propertylandusetype"), desc, SINGLE_FAMILY).select(code)
    return properties(spark, data_dir).join(bounded_broadcast(land), code, "left_semi").select("id", "parcelid", code)


def geolocated_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with both coordinates present."""
    return where_present(properties(spark, data_dir), ["latitude", "longitude"]).select("id", "latitude", "longitude")


def drop_multi_unit(df: DataFrame, column: str = "unitcnt") -> DataFrame:
    """Remove likely multi-family homes (2 to 4 units); missing and other counts stay."""
    return exclude_values(df, column, MULTI_UNIT_COUNTS)


def single_unit_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not duplexes, triplexes or quadruplexes."""
    return drop_multi_unit(properties(spark, data_dir)).select("id", "unitcnt")


def lookup_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property codes with no row in their lookup table: (lookup, code, records).

    A data-quality check on the acquisition join: such codes silently get a NULL
    description. NULL codes are not gaps.
    """
    props = properties(spark, data_dir)
    out = None
    for table, (code, _desc) in LOOKUPS.items():
        lookup = read_table(spark, data_dir, table).select(code)
        missing = props.where(F.col(code).isNotNull()).join(bounded_broadcast(lookup), code, "left_anti")
        counted = missing.groupBy(code).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(table).alias("lookup"), F.col(code).alias("code"), "records"
        )
        out = counted if out is None else out.unionByName(counted)
    return out
