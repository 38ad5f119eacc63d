"""Reading the project's source tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentkit.schemas import LOOKUPS, SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str, own_schema: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, or with the file's own."""
    reader = spark.read
    if name in SCHEMAS and not own_schema:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_lookups(spark: SparkSession, base_dir: str) -> list[tuple[DataFrame, str]]:
    """The seven code lookups as (table, code column) pairs, in a fixed order."""
    return [(read_table(spark, base_dir, name), code) for name, (code, _desc) in LOOKUPS.items()]
