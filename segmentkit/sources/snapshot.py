"""Read-through snapshots: reuse a committed copy, else build it once and commit it.

A snapshot lives in a folder of attempts. Each build writes a new attempt folder; the
writing job commits it by leaving ``_SUCCESS`` behind. Readers take the newest committed
attempt, so a build that died half-way is ignored and simply redone, and nothing is ever
deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmentkit.sources import fs


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest committed attempt under ``path``, or None."""
    root = path.rstrip("/")
    for name in reversed(fs.child_dirs(spark, root)):
        if name.startswith("attempt-") and fs.is_committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).csv(path)
    return reader.format(fmt).load(path)


def _write(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        writer.format(fmt).save(path)


def new_attempt(path: str) -> str:
    now = time.time_ns()
    return f"{path.rstrip('/')}/attempt-{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}-{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def store_table(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Commit ``df`` as the newest attempt at ``path`` and read it back.

    For results that follow from the current input, where an older attempt may be stale.
    """
    target = new_attempt(path)
    _write(df, target, "parquet")
    return _read(spark, target, "parquet", df.schema)


def cached_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Return the committed snapshot at ``path``; build, write and commit it when absent.

    ``build`` is only called on a miss, so a hit never reads the sources. CSV keeps no
    types, so a CSV snapshot needs ``schema`` to be read back; Parquet keeps its own.
    ``partition_by`` writes one sub-folder per value (for example one per split).
    """
    if fmt == "csv" and schema is None:
        raise ValueError("a CSV snapshot needs a schema to be read back")
    found = committed_attempt(spark, path)
    if found is None:
        df = build()
        found = new_attempt(path)
        _write(df, found, fmt, partition_by)
        if partition_by and not fs.child_dirs(spark, found):  # no rows, so no file that holds the schema
            found = new_attempt(path)
            _write(df, found, fmt)
    return _read(spark, found, fmt, schema)
