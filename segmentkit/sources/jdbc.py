"""Relational databases over JDBC, read in parallel slices of a numeric column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a whole table or a query result.

    With ``partition_column`` the read is split into ``num_partitions`` range queries on
    that column; without ``bounds`` they are fetched first with one MIN/MAX query. The
    bounds only shape the slices: rows outside them still land in the first or last one.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS segmentkit_source"
    base = {"url": url, "dbtable": source, **(options or {})}
    if partition_column is None:
        return spark.read.format("jdbc").options(**base).load()
    if bounds is None:
        edge = (
            spark.read.format("jdbc")
            .options(**{**base, "dbtable": f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) AS segmentkit_bounds"})
            .load()
            .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
            .first()
        )
        lo, hi = (edge["lo"], edge["hi"]) if edge and edge["lo"] is not None else (0, 0)
    else:
        lo, hi = bounds
    return (
        spark.read.format("jdbc")
        .options(**base)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
