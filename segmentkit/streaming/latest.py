"""A stored latest-sale table kept current by idempotent upserts.

The table holds, for every parcel, all transactions on its latest sale date. A batch of
new transactions is merged by taking the latest rows of the batch, putting them beside
the stored rows and keeping, per parcel, the rows on the newest date (ties kept, repeated
ids once). A late row with an older date therefore never replaces newer ones, one on the
same date joins them and a newer one replaces them; merging a batch twice changes
nothing, because the merge only takes maxima and removes copies.

Parcels are dealt to buckets by the last bits of a hash, and a merge reads and writes only the
buckets that its batch touches. A bucket that gets too many parcels is divided by the next bits
when it is written, so buckets keep their size while the table grows, and a small batch
rewrites a small part of a large table. A version is a small table naming the folder of every
bucket, committed by ``_SUCCESS``; readers use the newest committed version, so a merge that
died half-way leaves the previous version in force and is simply redone. Versions are read from
files, so no lineage builds up across batches.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.operators.relational import latest_per_key
from segmentkit.schemas import TRANSACTIONS
from segmentkit.sources import fs

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("transactiondate", T.DateType()),
        T.StructField("logerror", T.DoubleType()),
    ]
)
#: Parcels from which on a bucket is divided.
BUCKET_PARCELS = 200_000
#: A bucket holds the parcels whose hash ends in the ``bits`` bits of ``bucket``; without parcels it has no folder.
VERSION_SCHEMA = "bits int, bucket bigint, parcels bigint, folder string"
_VERSION = re.compile(r"^version-(\d{12})-[0-9a-f]+$")


def latest_rows(transactions: DataFrame) -> DataFrame:
    """Latest transactions per parcel of a raw batch, in the stored table's shape."""
    kept = latest_per_key(transactions, "parcelid", "transactiondate", unique="id")
    return kept.select(
        F.col("id").alias("transaction_id"),
        "parcelid",
        "transactiondate",
        F.nanvl(F.col("logerror"), F.lit(None).cast("double")).alias("logerror"),
    )


def merge_latest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows and a batch's latest rows, reduced to those on each parcel's latest date."""
    rows = stored.select(*LATEST_SCHEMA.fieldNames()).unionByName(fresh)
    return latest_per_key(rows, "parcelid", "transactiondate", unique="transaction_id")


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, path) of the newest committed version under ``root``, or None."""
    best = None
    for name in fs.child_dirs(spark, root):
        m = _VERSION.match(name)
        if m and fs.is_committed(spark, f"{root.rstrip('/')}/{name}"):
            v = int(m.group(1))
            if best is None or v > best[0]:
                best = (v, f"{root.rstrip('/')}/{name}")
    return best


class Bucket(NamedTuple):
    parcels: int = 0  # about so many
    folder: str | None = None  # under the table's root


def read_buckets(spark: SparkSession, version: str) -> dict[tuple[int, int], Bucket]:
    """The buckets of a version by their (bits, bucket). Every parcel belongs to exactly one."""
    rows = spark.read.schema(VERSION_SCHEMA).parquet(version).collect()  # one row per bucket
    return {(r["bits"], r["bucket"]): Bucket(r["parcels"], r["folder"]) for r in rows}


def _placed(rows: DataFrame, buckets: Iterable[tuple[int, int]]) -> DataFrame:
    """``rows`` in one of ``buckets``, with the ``bits`` and ``bucket`` of it."""
    buckets = list(buckets)
    ends = [F.struct(F.lit(n).alias("bits"), F.xxhash64("parcelid").bitwiseAND(F.lit((1 << n) - 1).cast("bigint")).alias("bucket")) for n in sorted({n for n, _ in buckets})]
    known = rows.sparkSession.createDataFrame(buckets, "bits int, bucket bigint")
    return rows.select("*", F.inline(F.array(*ends))).join(F.broadcast(known), ["bits", "bucket"], "left_semi")


def _divided(place: tuple[int, int], parcels: int, most: int) -> list[tuple[int, int]]:
    """The bucket itself, or those that replace it when it has more than ``most`` parcels."""
    (bits, bucket), more = place, max(0, math.ceil(math.log2(max(1, parcels) / most)))
    return [(bits + more, bucket + (i << bits)) for i in range(1 << more)]


def _read_folders(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    paths = [f"{root.rstrip('/')}/{folder}" for folder in folders]
    return spark.read.schema(LATEST_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LATEST_SCHEMA)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    found = current_version(spark, root)
    return None if found is None else _read_folders(spark, root, [b.folder for b in read_buckets(spark, found[1]).values() if b.folder])


def upsert_latest(spark: SparkSession, root: str, batch: DataFrame, bucket_parcels: int = BUCKET_PARCELS) -> int:
    """Merge ``batch`` into the table at ``root`` and commit it as the version after the current one.

    Merging is idempotent, so a batch that a stream replays changes nothing. Buckets with more
    than ``bucket_parcels`` parcels are divided when the batch touches them.
    """
    found = current_version(spark, root)
    version = 0 if found is None else found[0] + 1
    buckets = {(0, 0): Bucket()} if found is None else read_buckets(spark, found[1])
    name = f"{version:012d}-{uuid.uuid4().hex[:8]}"
    fresh = latest_rows(batch).persist()
    try:
        arrived = _placed(fresh, buckets).groupBy("bits", "bucket").agg(F.approx_count_distinct("parcelid").alias("parcels")).collect()
        touched = {(r["bits"], r["bucket"]): r["parcels"] for r in arrived}
        if touched:
            before = {place: buckets.pop(place) for place in touched}
            places = [new for place, more in touched.items() for new in _divided(place, before[place].parcels + more, bucket_parcels)]
            stored = _read_folders(spark, root, [b.folder for b in before.values() if b.folder])
            merged = _placed(merge_latest(stored, fresh), places)
            # Few files for each bucket; Spark splits one that a busy parcel makes large.
            folder = f"{root.rstrip('/')}/rows-{name}"
            merged.hint("rebalance", F.col("bits"), F.col("bucket")).write.partitionBy("bits", "bucket").parquet(folder)
            written = spark.read.schema(merged.schema).parquet(folder).groupBy("bits", "bucket").agg(F.approx_count_distinct("parcelid").alias("parcels"))
            buckets |= dict.fromkeys(places, Bucket())
            buckets |= {(r["bits"], r["bucket"]): Bucket(r["parcels"], f"rows-{name}/bits={r['bits']}/bucket={r['bucket']}") for r in written.collect()}
    finally:
        fresh.unpersist()
    rows = [(*place, *bucket) for place, bucket in sorted(buckets.items())]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{root.rstrip('/')}/version-{name}")
    return version


def run_latest_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    schema: T.StructType = TRANSACTIONS,
) -> DataFrame:
    """Stream Parquet transactions from ``source`` into the latest-sale table at ``root``.

    Progress lives in ``checkpoint``: after a stop the stream resumes at the first batch
    not yet committed, and the idempotent upsert makes a replayed batch harmless. The
    call processes everything available, then returns the table.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, root, batch)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = read_latest(spark, root)
    return table if table is not None else spark.createDataFrame([], LATEST_SCHEMA)
